WITH ev AS (
  SELECT run_id, line_no,
         TRY_CAST(regexp_extract(line, '^.{23}: [A-Za-z]+:: Round (\d+): (.*)$', 1) AS INTEGER) AS round_id,
         regexp_extract(line, '^.{23}: [A-Za-z]+:: Round (\d+): (.*)$', 2) AS message
  FROM run_log
  WHERE regexp_matches(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([A-Za-z]+)::')
    AND try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL
    AND regexp_matches(line, '^.{23}: [A-Za-z]+:: Round (\d+): (.*)$')),
num AS (
  SELECT *,
    CASE WHEN regexp_matches(message, '^labels received, (\d+) rows$')
         THEN TRY_CAST(regexp_extract(message, '^labels received, (\d+) rows$', 1) AS BIGINT) END AS lab,
    CASE WHEN regexp_matches(message, '^sampling finished, (\d+) records$')
         THEN TRY_CAST(regexp_extract(message, '^sampling finished, (\d+) records$', 1) AS BIGINT) END AS smp,
    CASE WHEN regexp_matches(message, '^scoring (\d+) records$')
         THEN TRY_CAST(regexp_extract(message, '^scoring (\d+) records$', 1) AS BIGINT) END AS sco,
    CASE WHEN regexp_matches(message, '^finished in (\d+) seconds$')
         THEN TRY_CAST(regexp_extract(message, '^finished in (\d+) seconds$', 1) AS BIGINT) END AS sec,
    nullif(regexp_extract(message, '^training tag (.+)$', 1), '') AS trained,
    nullif(regexp_extract(message, '^tag (.+) skipped, (.+)$', 1), '') AS skipped
  FROM ev)
SELECT run_id, round_id,
  (max(CASE WHEN lab IS NOT NULL THEN {'l': line_no, 'v': lab} END)).v AS labels_received,
  (max(CASE WHEN smp IS NOT NULL THEN {'l': line_no, 'v': smp} END)).v AS sampled,
  (max(CASE WHEN sco IS NOT NULL THEN {'l': line_no, 'v': sco} END)).v AS scored,
  count(DISTINCT trained)::BIGINT AS tags_trained,
  count(DISTINCT skipped)::BIGINT AS tags_skipped,
  (max(CASE WHEN sec IS NOT NULL THEN {'l': line_no, 'v': sec} END)).v AS seconds,
  count(*)::BIGINT AS n_lines
FROM num GROUP BY run_id, round_id
