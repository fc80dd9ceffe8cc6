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
  FROM rows GROUP BY ALL), counts AS (
  SELECT run_id, round_id, tag, split, sum(y)::BIGINT AS n_pos, sum(1 - y)::BIGINT AS n_neg FROM rows GROUP BY ALL),
pairs AS (
  SELECT p.run_id, p.round_id, p.tag, p.split,
         sum(CASE WHEN p.proba > n.proba THEN 1.0 WHEN p.proba = n.proba THEN 0.5 ELSE 0.0 END) AS u
  FROM rows p JOIN rows n ON p.run_id = n.run_id AND p.round_id = n.round_id AND p.tag = n.tag AND p.split = n.split AND p.y = 1 AND n.y = 0
  GROUP BY ALL),
auc AS (
  SELECT c.*, CASE WHEN c.n_pos = 0 OR c.n_neg = 0 THEN NULL
                   ELSE coalesce(pr.u, 0.0) / (c.n_pos::DOUBLE * c.n_neg::DOUBLE) END AS auc
  FROM counts c LEFT JOIN pairs pr USING (run_id, round_id, tag, split)),
s AS (SELECT c.run_id, c.round_id, c.tag, c.split,
             (c.tp + c.fn)::DOUBLE / (c.tp + c.fp + c.fn + c.tn) AS pos_rate, a.auc AS roc_auc,
             CASE WHEN (c.tp + c.fp) = 0 THEN 0.0 ELSE (c.tp)::DOUBLE / (c.tp + c.fp) END AS precision, CASE WHEN (c.tp + c.fn) = 0 THEN 0.0 ELSE (c.tp)::DOUBLE / (c.tp + c.fn) END AS recall,
             CASE WHEN (2 * c.tp + c.fp + c.fn) = 0 THEN 0.0 ELSE (2 * c.tp)::DOUBLE / (2 * c.tp + c.fp + c.fn) END AS f1,
             CASE WHEN c.tp + c.fn = 0 OR c.tn + c.fp = 0 THEN NULL
                  ELSE (c.tp::DOUBLE / (c.tp + c.fn) + c.tn::DOUBLE / (c.tn + c.fp)) / 2 END AS pred_auc
      FROM conf c JOIN auc a USING (run_id, round_id, tag, split)),
rm AS (SELECT run_id, round_id, tag,
  max(CASE WHEN split = 'train' THEN pos_rate END) AS train_pos_rate,
  max(CASE WHEN split = 'train' THEN roc_auc END) AS train_roc_auc,
  max(CASE WHEN split = 'train' THEN precision END) AS train_precision,
  max(CASE WHEN split = 'train' THEN recall END) AS train_recall,
  max(CASE WHEN split = 'train' THEN f1 END) AS train_f1,
  max(CASE WHEN split = 'train' THEN pred_auc END) AS train_pred_auc,
  max(CASE WHEN split = 'test' THEN pos_rate END) AS test_pos_rate,
  max(CASE WHEN split = 'test' THEN roc_auc END) AS test_roc_auc,
  max(CASE WHEN split = 'test' THEN precision END) AS test_precision,
  max(CASE WHEN split = 'test' THEN recall END) AS test_recall,
  max(CASE WHEN split = 'test' THEN f1 END) AS test_f1,
  max(CASE WHEN split = 'test' THEN pred_auc END) AS test_pred_auc
  FROM s GROUP BY ALL),
nt AS (SELECT run_id, round_id, count(*)::BIGINT AS n_train FROM (SELECT DISTINCT run_id, round_id, uid FROM round_labels)
       WHERE uid IN (SELECT uid FROM coded_answers) GROUP BY ALL)
SELECT rm.run_id, rm.round_id, rm.tag, coalesce(nt.n_train, 0)::BIGINT AS n_train, rm.test_roc_auc, rm.test_f1,
       rm.test_roc_auc - lag(rm.test_roc_auc) OVER (PARTITION BY rm.run_id, rm.tag ORDER BY rm.round_id) AS d_auc,
       rm.test_f1 - lag(rm.test_f1) OVER (PARTITION BY rm.run_id, rm.tag ORDER BY rm.round_id) AS d_f1
FROM rm LEFT JOIN nt USING (run_id, round_id)
