WITH b AS (SELECT DISTINCT run_id, round_id, uid, tags FROM round_labels),
rounds AS (SELECT DISTINCT run_id, round_id FROM b),
carried AS (SELECT b.run_id, b.round_id + 1 AS round_id, b.uid, b.tags FROM b
            JOIN rounds r ON r.run_id = b.run_id AND r.round_id = b.round_id + 1),
new AS (SELECT b.* FROM b WHERE b.round_id > 1 AND NOT EXISTS (
          SELECT 1 FROM carried c WHERE c.run_id = b.run_id AND c.round_id = b.round_id AND c.uid = b.uid))
SELECT run_id, round_id::INT AS round_id, uid, tags FROM b WHERE round_id = 1
UNION ALL SELECT run_id, round_id::INT, uid, tags FROM carried
UNION ALL SELECT run_id, round_id::INT, uid, tags FROM new
