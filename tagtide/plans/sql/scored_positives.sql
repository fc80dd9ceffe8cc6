SELECT run_id, round_id, tag, count(*)::BIGINT AS n, sum(CASE WHEN proba > 0.6 THEN 1 ELSE 0 END)::BIGINT AS n_pos,
       sum(CASE WHEN proba > 0.6 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS pos_share
FROM round_scores GROUP BY ALL
