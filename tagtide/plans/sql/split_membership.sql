WITH r AS (SELECT DISTINCT run_id, round_id FROM round_labels),
u AS (SELECT DISTINCT uid FROM coded_answers),
l AS (SELECT DISTINCT run_id, round_id, uid FROM round_labels)
SELECT r.run_id, r.round_id, u.uid, CASE WHEN l.uid IS NULL THEN 'test' ELSE 'train' END AS split
FROM r CROSS JOIN u LEFT JOIN l ON l.run_id = r.run_id AND l.round_id = r.round_id AND l.uid = u.uid
