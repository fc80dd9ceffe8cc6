WITH pts AS (SELECT run_id, round_id, uid,
        coalesce(max(CASE WHEN tag = 'pet' THEN proba END), 0.0) AS pet,
        coalesce(max(CASE WHEN tag = 'price' THEN proba END), 0.0) AS price,
        coalesce(max(CASE WHEN tag = 'taste' THEN proba END), 0.0) AS taste
      FROM round_scores GROUP BY ALL),
d AS (SELECT run_id, round_id, uid, unnest([(pet - 0.1) * (pet - 0.1) + (price - 0.1) * (price - 0.1) + (taste - 0.1) * (taste - 0.1), (pet - 0.5) * (pet - 0.5) + (price - 0.5) * (price - 0.5) + (taste - 0.5) * (taste - 0.5), (pet - 0.9) * (pet - 0.9) + (price - 0.1) * (price - 0.1) + (taste - 0.5) * (taste - 0.5), (pet - 0.1) * (pet - 0.1) + (price - 0.9) * (price - 0.9) + (taste - 0.9) * (taste - 0.9)]) AS dist,
             unnest(range(0, 4)) AS cluster_id FROM pts),
asg AS (SELECT run_id, round_id, uid, cluster_id::INT AS cluster_id, dist FROM (
          SELECT *, row_number() OVER (PARTITION BY run_id, round_id, uid ORDER BY dist, cluster_id) AS rn FROM d) WHERE rn = 1),
l AS (SELECT DISTINCT run_id, round_id, uid FROM round_labels),
sizes AS (SELECT a.run_id, a.round_id, a.cluster_id, count(*)::BIGINT AS n,
                 sum(CASE WHEN l.uid IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_unlabelled
          FROM asg a LEFT JOIN l USING (run_id, round_id, uid) GROUP BY ALL),
nxt AS (SELECT run_id, (round_id - 1)::INT AS round_id, uid FROM l),
new AS (SELECT * FROM nxt WHERE NOT EXISTS (
          SELECT 1 FROM l WHERE l.run_id = nxt.run_id AND l.round_id = nxt.round_id AND l.uid = nxt.uid)),
smp AS (SELECT a.run_id, a.round_id, a.cluster_id, count(*) AS n_sampled
        FROM asg a JOIN new USING (run_id, round_id, uid) GROUP BY ALL),
rows AS (SELECT s.run_id, s.round_id, s.cluster_id, s.n, s.n_unlabelled, coalesce(m.n_sampled, 0)::BIGINT AS n_sampled
         FROM sizes s LEFT JOIN smp m USING (run_id, round_id, cluster_id)
         WHERE (s.run_id, s.round_id) IN (SELECT DISTINCT run_id, round_id FROM nxt))
SELECT run_id, round_id, cluster_id, n, n_unlabelled, n_sampled,
       CASE WHEN sum(n_unlabelled) OVER w > 0 THEN n_unlabelled / sum(n_unlabelled) OVER w END AS expected_share,
       CASE WHEN sum(n_sampled) OVER w > 0 THEN n_sampled / sum(n_sampled) OVER w END AS sample_share,
       CASE WHEN sum(CASE WHEN n_unlabelled > 0 THEN 1 ELSE 0 END) OVER w > 0
            THEN floor(sum(n_sampled) OVER w / sum(CASE WHEN n_unlabelled > 0 THEN 1 ELSE 0 END) OVER w) END::BIGINT AS equal_quota
FROM rows WINDOW w AS (PARTITION BY run_id, round_id)
