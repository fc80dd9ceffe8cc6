WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
cand AS (SELECT uid FROM comments GROUP BY uid HAVING max(len(list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> ''))) = 0),
picked AS (SELECT uid FROM cand ORDER BY md5('7' || ':' || uid::VARCHAR), uid LIMIT 100)
SELECT l.text AS Text, l.uid AS UID, '' AS Tags FROM latest l JOIN picked USING (uid)
