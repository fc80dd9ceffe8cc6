WITH one AS (SELECT run_id, round_id, tag, uid, max(proba) AS proba FROM round_scores GROUP BY ALL),
b AS (SELECT *, least(greatest(floor(proba * 10), 0), 9)::INTEGER AS bk FROM one),
r AS (
  SELECT run_id, round_id, tag, count(*)::BIGINT AS n, avg(proba) AS mean_proba,
         avg(CASE WHEN proba >= 0.6 THEN 1.0 ELSE 0.0 END) AS share_pos,
         greatest(count(*) FILTER (WHERE bk = 0) / count(*), 0.0001) AS s0,
         greatest(count(*) FILTER (WHERE bk = 1) / count(*), 0.0001) AS s1,
         greatest(count(*) FILTER (WHERE bk = 2) / count(*), 0.0001) AS s2,
         greatest(count(*) FILTER (WHERE bk = 3) / count(*), 0.0001) AS s3,
         greatest(count(*) FILTER (WHERE bk = 4) / count(*), 0.0001) AS s4,
         greatest(count(*) FILTER (WHERE bk = 5) / count(*), 0.0001) AS s5,
         greatest(count(*) FILTER (WHERE bk = 6) / count(*), 0.0001) AS s6,
         greatest(count(*) FILTER (WHERE bk = 7) / count(*), 0.0001) AS s7,
         greatest(count(*) FILTER (WHERE bk = 8) / count(*), 0.0001) AS s8,
         greatest(count(*) FILTER (WHERE bk = 9) / count(*), 0.0001) AS s9
  FROM b GROUP BY run_id, round_id, tag),
l AS (
  SELECT *, lag(round_id) OVER w AS prev_round, lag(mean_proba) OVER w AS pm, lag(share_pos) OVER w AS ps,
         lag(s0) OVER w AS p0, lag(s1) OVER w AS p1, lag(s2) OVER w AS p2, lag(s3) OVER w AS p3, lag(s4) OVER w AS p4, lag(s5) OVER w AS p5, lag(s6) OVER w AS p6, lag(s7) OVER w AS p7, lag(s8) OVER w AS p8, lag(s9) OVER w AS p9
  FROM r WINDOW w AS (PARTITION BY run_id, tag ORDER BY round_id))
SELECT run_id, round_id, tag, n, mean_proba, share_pos, prev_round,
       mean_proba - pm AS d_mean, share_pos - ps AS d_share_pos,
       (s0 - p0) * ln(s0 / p0)
           + (s1 - p1) * ln(s1 / p1)
           + (s2 - p2) * ln(s2 / p2)
           + (s3 - p3) * ln(s3 / p3)
           + (s4 - p4) * ln(s4 / p4)
           + (s5 - p5) * ln(s5 / p5)
           + (s6 - p6) * ln(s6 / p6)
           + (s7 - p7) * ln(s7 / p7)
           + (s8 - p8) * ln(s8 / p8)
           + (s9 - p9) * ln(s9 / p9) AS psi
FROM l
