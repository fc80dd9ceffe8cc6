WITH n AS (SELECT *, (row_number() OVER (ORDER BY date ASC NULLS FIRST, link ASC NULLS FIRST, headline ASC NULLS FIRST, category ASC NULLS FIRST, authors ASC NULLS FIRST, short_description ASC NULLS FIRST) - 1)::BIGINT AS UID FROM headlines)
SELECT UID, headline AS Text, coalesce(category, '') AS Tags, CASE WHEN UID < 10000 THEN 'train' ELSE 'rest' END AS split FROM n
