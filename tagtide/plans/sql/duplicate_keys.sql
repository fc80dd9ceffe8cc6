WITH v AS (SELECT uid, text, tags, survey_id, received_at, count(*) AS n FROM comments GROUP BY ALL)
SELECT uid, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions, count(*) > 1 AS conflicting
FROM v GROUP BY uid HAVING sum(n) > 1
