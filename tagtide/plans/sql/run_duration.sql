WITH p AS (SELECT run_id, try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS ts,
             regexp_extract(line, '^.{23}: (.*?)::', 1) AS level FROM run_log),
dur AS (SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts,
        coalesce((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000, -1)::BIGINT AS seconds,
        count(*)::BIGINT AS n_lines, sum(CASE WHEN ts IS NOT NULL AND level = 'ERROR' THEN 1 ELSE 0 END)::BIGINT AS n_errors
        FROM p GROUP BY run_id)
SELECT * FROM dur
