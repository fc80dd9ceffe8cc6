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
  FROM rows GROUP BY ALL),
m AS (SELECT *, tp + fp + fn + tn AS n,
        CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp)::DOUBLE / (tp + fp) END AS p1, CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE (tp)::DOUBLE / (tp + fn) END AS r1, CASE WHEN (2 * tp + fp + fn) = 0 THEN 0.0 ELSE (2 * tp)::DOUBLE / (2 * tp + fp + fn) END AS f1_1,
        CASE WHEN (tn + fn) = 0 THEN 0.0 ELSE (tn)::DOUBLE / (tn + fn) END AS p0, CASE WHEN (tn + fp) = 0 THEN 0.0 ELSE (tn)::DOUBLE / (tn + fp) END AS r0, CASE WHEN (2 * tn + fn + fp) = 0 THEN 0.0 ELSE (2 * tn)::DOUBLE / (2 * tn + fn + fp) END AS f1_0,
        CASE WHEN (tp + fp + fn + tn) = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS acc FROM conf)
SELECT run_id, round_id, tag, split, '0' AS row_name, p0 AS precision, r0 AS recall, f1_0 AS f1, (tn + fp)::BIGINT AS support FROM m
UNION ALL SELECT run_id, round_id, tag, split, '1', p1, r1, f1_1, (tp + fn)::BIGINT FROM m
UNION ALL SELECT run_id, round_id, tag, split, 'accuracy', acc, acc, acc, n::BIGINT FROM m
UNION ALL SELECT run_id, round_id, tag, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM m
UNION ALL SELECT run_id, round_id, tag, split, 'weighted avg',
  (p0 * (tn + fp) + p1 * (tp + fn))::DOUBLE / n, (r0 * (tn + fp) + r1 * (tp + fn))::DOUBLE / n,
  (f1_0 * (tn + fp) + f1_1 * (tp + fn))::DOUBLE / n, n::BIGINT FROM m
