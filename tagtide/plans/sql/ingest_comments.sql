WITH v AS (SELECT DISTINCT uid, text, tags, survey_id, received_at FROM comments),
ok AS (SELECT uid FROM v GROUP BY uid HAVING count(*) = 1),
p AS (SELECT v.*, list_filter(list_transform(string_split(coalesce(v.tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '') AS t FROM v JOIN ok USING (uid))
SELECT uid, CASE WHEN text IS NULL OR regexp_replace(text, '^{WS}+|{WS}+$', '', 'g') = '' THEN '' ELSE text END AS text,
       array_to_string(list_filter(t, lambda x, i: list_position(t, x) = i), ', ') AS tags, survey_id, received_at
FROM p
