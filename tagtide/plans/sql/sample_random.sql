WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
top AS (SELECT survey_id FROM comments GROUP BY survey_id ORDER BY count(*) DESC, survey_id ASC LIMIT 1),
run AS (SELECT min(run_id) AS run_id FROM round_labels),
pop AS (SELECT DISTINCT c.uid FROM comments c JOIN top USING (survey_id)
        WHERE c.uid NOT IN (SELECT l.uid FROM round_labels l JOIN run USING (run_id) WHERE l.round_id = 1)),
picked AS (SELECT uid FROM pop ORDER BY md5('7' || ':' || uid::VARCHAR), uid LIMIT 20)
SELECT l.uid, l.text, '' AS Tags FROM latest l JOIN picked USING (uid)
