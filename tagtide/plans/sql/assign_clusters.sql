WITH pts AS (SELECT run_id, round_id, uid,
        coalesce(max(CASE WHEN tag = 'pet' THEN proba END), 0.0) AS pet,
        coalesce(max(CASE WHEN tag = 'price' THEN proba END), 0.0) AS price,
        coalesce(max(CASE WHEN tag = 'taste' THEN proba END), 0.0) AS taste
      FROM round_scores GROUP BY ALL),
d AS (SELECT run_id, round_id, uid, unnest([(pet - 0.1) * (pet - 0.1) + (price - 0.1) * (price - 0.1) + (taste - 0.1) * (taste - 0.1), (pet - 0.5) * (pet - 0.5) + (price - 0.5) * (price - 0.5) + (taste - 0.5) * (taste - 0.5), (pet - 0.9) * (pet - 0.9) + (price - 0.1) * (price - 0.1) + (taste - 0.5) * (taste - 0.5), (pet - 0.1) * (pet - 0.1) + (price - 0.9) * (price - 0.9) + (taste - 0.9) * (taste - 0.9)]) AS dist,
             unnest(range(0, 4)) AS cluster_id FROM pts),
asg AS (SELECT run_id, round_id, uid, cluster_id::INT AS cluster_id, dist FROM (
          SELECT *, row_number() OVER (PARTITION BY run_id, round_id, uid ORDER BY dist, cluster_id) AS rn FROM d) WHERE rn = 1)
SELECT * FROM asg
