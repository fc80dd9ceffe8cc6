WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
answers AS (
  SELECT uid, tags FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST) AS rn
                         FROM coded_answers) WHERE rn = 1),
run AS (SELECT min(run_id) AS run_id FROM round_scores),
rnd AS (SELECT max(round_id) AS round_id FROM round_scores JOIN run USING (run_id)),
model AS (SELECT uid, coalesce(list_sort(list(DISTINCT tag) FILTER (WHERE proba > 0.6)), []) AS arr
          FROM round_scores JOIN run USING (run_id) JOIN rnd USING (round_id) GROUP BY uid),
every AS (SELECT l.uid, l.text, l.survey_id, l.received_at, a.uid IS NOT NULL AS coded, list_filter(list_transform(string_split(coalesce(a.tags, ''), ','), lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')), lambda x: x <> '') AS ca, list_filter(list_transform(string_split(coalesce(l.tags, ''), ','), lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')), lambda x: x <> '') AS oa, m.arr AS ma
          FROM latest l LEFT JOIN answers a USING (uid) LEFT JOIN model m USING (uid)),
final AS (SELECT uid, text, survey_id, received_at,
                 CASE WHEN coded THEN 'coder' WHEN len(oa) > 0 THEN 'record' WHEN ma IS NOT NULL THEN 'model' ELSE 'none' END AS source,
                 CASE WHEN coded THEN list_filter(ca, lambda x, i: list_position(ca, x) = i) WHEN len(oa) > 0 THEN list_filter(oa, lambda x, i: list_position(oa, x) = i) WHEN ma IS NOT NULL THEN ma ELSE [] END AS arr
          FROM every)
SELECT text AS Text, uid AS UID, coalesce(array_to_string(arr, ', '), '') AS Tags, source FROM final
