WITH p AS (SELECT run_id, try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS ts,
             regexp_extract(line, '^.{23}: (.*?)::', 1) AS level FROM run_log),
dur AS (SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts,
        coalesce((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000, -1)::BIGINT AS seconds,
        count(*)::BIGINT AS n_lines, sum(CASE WHEN ts IS NOT NULL AND level = 'ERROR' THEN 1 ELSE 0 END)::BIGINT AS n_errors
        FROM p GROUP BY run_id),
runs AS (SELECT run_id, count(DISTINCT round_id)::BIGINT AS n_rounds FROM
         (SELECT run_id, round_id FROM round_labels UNION ALL SELECT run_id, round_id FROM round_scores) GROUP BY run_id),
lab AS (SELECT run_id, sum(CASE WHEN round_id = 1 THEN 1 ELSE 0 END) AS r1, count(DISTINCT uid)::BIGINT AS total_labelled
        FROM round_labels GROUP BY run_id),
sco AS (SELECT run_id, count(DISTINCT uid)::BIGINT AS n_scored, count(DISTINCT tag)::BIGINT AS n_tags FROM round_scores GROUP BY run_id)
SELECT r.run_id, r.n_rounds, (CASE WHEN lab.r1 > 0 THEN lab.r1 END)::BIGINT AS labels_per_round,
       coalesce(lab.total_labelled, 0)::BIGINT AS total_labelled, coalesce(sco.n_scored, 0)::BIGINT AS n_scored,
       coalesce(sco.n_tags, 0)::BIGINT AS n_tags, 0.6::DOUBLE AS cutoff, coalesce(dur.seconds, -1)::BIGINT AS seconds
FROM runs r LEFT JOIN lab USING (run_id) LEFT JOIN sco USING (run_id) LEFT JOIN dur USING (run_id)
