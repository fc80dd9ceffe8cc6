WITH truth AS (
  SELECT uid, tags AS truth_tags FROM (
    SELECT uid, tags, row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST,
                                         coder_id DESC NULLS LAST) AS rn
    FROM coded_answers) WHERE rn = 1),
rows AS (
  SELECT s.run_id, s.round_id, s.uid, s.tag, s.proba,
         CASE WHEN list_contains(list_filter(list_transform(string_split(coalesce(t.truth_tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> ''), s.tag) THEN 1 ELSE 0 END AS y,
         CASE WHEN l.uid IS NOT NULL THEN 'train' ELSE 'test' END AS split
  FROM round_scores s JOIN truth t ON s.uid = t.uid
  LEFT JOIN (SELECT DISTINCT run_id, round_id, uid FROM round_labels) l
    ON l.run_id = s.run_id AND l.round_id = s.round_id AND l.uid = s.uid),
test AS (SELECT * FROM rows WHERE split = 'test'),
counts AS (
  SELECT run_id, round_id, tag, sum(y)::BIGINT AS n_pos, sum(1 - y)::BIGINT AS n_neg FROM test GROUP BY ALL),
pairs AS (
  SELECT p.run_id, p.round_id, p.tag,
         sum(CASE WHEN p.proba > n.proba THEN 1.0 WHEN p.proba = n.proba THEN 0.5 ELSE 0.0 END) AS u
  FROM test p JOIN test n ON p.run_id = n.run_id AND p.round_id = n.round_id AND p.tag = n.tag AND p.y = 1 AND n.y = 0
  GROUP BY ALL),
auc AS (
  SELECT c.*, CASE WHEN c.n_pos = 0 OR c.n_neg = 0 THEN NULL
                   ELSE coalesce(pr.u, 0.0) / (c.n_pos::DOUBLE * c.n_neg::DOUBLE) END AS auc
  FROM counts c LEFT JOIN pairs pr USING (run_id, round_id, tag)),
base AS (SELECT run_id, round_id, tag, count(*)::BIGINT AS n,
           avg(-(y * ln(least(greatest(proba, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(proba, 1e-7), 1 - 1e-7)))) AS log_loss,
           avg(CASE WHEN (CASE WHEN proba >= 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy
         FROM test GROUP BY ALL)
SELECT b.run_id, b.round_id, b.tag, b.n, b.log_loss, b.accuracy, a.auc FROM base b JOIN auc a USING (run_id, round_id, tag)
