WITH c AS (SELECT id, string_agg(tag, ', ' ORDER BY tag) AS Tags
           FROM (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL) GROUP BY id)
SELECT q.id AS UID, q.title AS Text, q.body AS Body, c.Tags FROM questions q JOIN c USING (id)
