SELECT run_id,
  CASE WHEN regexp_matches(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([A-Za-z]+)::')
            AND try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
       THEN regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([A-Za-z]+)::', 2) ELSE 'UNPARSED' END AS level,
  count(*)::BIGINT AS n
FROM run_log GROUP BY ALL
