WITH c AS (SELECT category, count(*)::BIGINT AS n FROM headlines GROUP BY category)
SELECT category, n, rank FROM (
  SELECT category, n, (row_number() OVER (ORDER BY n DESC, category ASC NULLS FIRST))::INT AS rank FROM c)
WHERE rank <= 10
