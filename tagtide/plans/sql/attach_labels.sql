WITH s AS (SELECT DISTINCT run_id, uid FROM round_labels WHERE round_id = 1),
a AS (SELECT uid, tags, n FROM (
        SELECT uid, tags, count(*) OVER (PARTITION BY uid) AS n,
               row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST, coder_id DESC NULLS LAST) AS rn
        FROM coded_answers) WHERE rn = 1)
SELECT s.run_id, s.uid, CASE WHEN a.uid IS NULL THEN NULL ELSE coalesce(a.tags, '') END AS tags,
       a.uid IS NULL AS missing, coalesce(a.n, 0)::BIGINT AS n_answers
FROM s LEFT JOIN a USING (uid)
