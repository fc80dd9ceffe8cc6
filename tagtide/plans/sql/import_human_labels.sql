WITH run AS (SELECT min(run_id) AS run_id FROM round_labels),
lr AS (SELECT max(l.round_id) AS round_id FROM round_labels l JOIN run USING (run_id)),
cur AS (SELECT DISTINCT l.uid, l.tags FROM round_labels l JOIN run USING (run_id) JOIN lr USING (round_id)),
a AS (SELECT uid, tags FROM (SELECT uid, tags, row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST, coder_id DESC NULLS LAST) rn
      FROM coded_answers) WHERE rn = 1 AND uid NOT IN (SELECT uid FROM cur)),
s AS (SELECT uid, coalesce(tags, '') AS tags FROM a ORDER BY uid LIMIT 20)
SELECT (SELECT run_id FROM run) AS run_id, ((SELECT round_id FROM lr) + 1)::INT AS round_id, uid, tags FROM cur
UNION ALL
SELECT (SELECT run_id FROM run), ((SELECT round_id FROM lr) + 1)::INT, uid, tags FROM s
