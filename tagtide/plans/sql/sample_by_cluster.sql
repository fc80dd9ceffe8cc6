WITH run AS (SELECT min(run_id) AS run_id FROM round_scores),
prev AS (SELECT s.* FROM round_scores s JOIN run USING (run_id) WHERE s.round_id = 1),
cl AS (SELECT DISTINCT uid, CASE WHEN proba < 0.2 THEN 0 WHEN proba < 0.9 THEN 1 ELSE 2 END AS cluster FROM prev WHERE tag = 'taste'),
pop AS (SELECT DISTINCT p.uid, cl.cluster, md5('7' || ':' || p.uid::VARCHAR) AS h FROM prev p JOIN cl USING (uid)
        WHERE p.uid NOT IN (SELECT l.uid FROM round_labels l JOIN run USING (run_id) WHERE l.round_id = 1)),
q AS (SELECT 20 // count(DISTINCT cluster) AS q FROM pop),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY h, uid) AS rn FROM pop)
SELECT uid, cluster::INT AS cluster, '' AS Tags FROM r ORDER BY (rn > (SELECT q FROM q)), h, uid LIMIT 20
