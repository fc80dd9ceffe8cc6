SELECT 'category' AS "column", count(DISTINCT category)::BIGINT AS n_distinct, (count(*) - count(category))::BIGINT AS n_null, 1 AS position FROM headlines
UNION ALL
SELECT 'headline' AS "column", count(DISTINCT headline)::BIGINT AS n_distinct, (count(*) - count(headline))::BIGINT AS n_null, 2 AS position FROM headlines
UNION ALL
SELECT 'authors' AS "column", count(DISTINCT authors)::BIGINT AS n_distinct, (count(*) - count(authors))::BIGINT AS n_null, 3 AS position FROM headlines
UNION ALL
SELECT 'link' AS "column", count(DISTINCT link)::BIGINT AS n_distinct, (count(*) - count(link))::BIGINT AS n_null, 4 AS position FROM headlines
UNION ALL
SELECT 'short_description' AS "column", count(DISTINCT short_description)::BIGINT AS n_distinct, (count(*) - count(short_description))::BIGINT AS n_null, 5 AS position FROM headlines
UNION ALL
SELECT 'date' AS "column", count(DISTINCT date)::BIGINT AS n_distinct, (count(*) - count(date))::BIGINT AS n_null, 6 AS position FROM headlines
