SELECT run_id, round_id, uid, tag, CASE WHEN proba >= 0.6 THEN 1 ELSE 0 END AS pred FROM round_scores
