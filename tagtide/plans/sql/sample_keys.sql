WITH k AS (SELECT DISTINCT id FROM question_tags),
picked AS (SELECT id FROM k ORDER BY md5('7' || ':' || id::VARCHAR), id LIMIT 200)
SELECT id, tag FROM question_tags WHERE id IN (SELECT id FROM picked)
