WITH pairs AS (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL),
c AS (SELECT tag, count(*)::BIGINT AS n FROM pairs GROUP BY tag)
SELECT tag, n FROM c WHERE n > (SELECT floor(count(DISTINCT id) * 0.06) FROM question_tags)
