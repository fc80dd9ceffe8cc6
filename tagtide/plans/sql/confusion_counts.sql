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
    ON l.run_id = s.run_id AND l.round_id = s.round_id AND l.uid = s.uid), conf AS (
  SELECT run_id, round_id, tag, split,
         sum(CASE WHEN y = 1 AND proba >= 0.6 THEN 1 ELSE 0 END)::BIGINT AS tp,
         sum(CASE WHEN y = 0 AND proba >= 0.6 THEN 1 ELSE 0 END)::BIGINT AS fp,
         sum(CASE WHEN y = 1 AND proba < 0.6 THEN 1 ELSE 0 END)::BIGINT AS fn,
         sum(CASE WHEN y = 0 AND proba < 0.6 THEN 1 ELSE 0 END)::BIGINT AS tn
  FROM rows GROUP BY ALL)
SELECT * FROM conf
