WITH pairs AS (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL)
SELECT id, string_agg(tag, ', ' ORDER BY tag) AS Tags, count(*)::INT AS n_tags FROM pairs GROUP BY id
