WITH p AS (SELECT DISTINCT run_id, round_id, uid, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '') AS t FROM round_labels),
rows AS (SELECT p.run_id, p.round_id, tg.tag, p.uid, CASE WHEN list_contains(p.t, tg.tag) THEN 1 ELSE 0 END AS y
         FROM p CROSS JOIN (SELECT unnest(['taste', 'price', 'pet']) AS tag) tg),
num AS (SELECT *, row_number() OVER (PARTITION BY run_id, round_id, tag, y ORDER BY uid) - 1 AS idx FROM rows),
sz AS (SELECT run_id, round_id, tag, y, count(*) AS n FROM rows GROUP BY ALL),
dr AS (SELECT sz.*, j, ('0x' || substr(md5('7' || ':' || sz.tag || ':' || sz.y::VARCHAR || ':' || j::VARCHAR), 1, 8))::BIGINT % sz.n AS idx
       FROM sz CROSS JOIN (SELECT unnest(range(0, 50)) AS j))
SELECT dr.run_id, dr.round_id, dr.tag, dr.y::INT AS y, dr.j::INT AS j, num.uid
FROM dr JOIN num USING (run_id, round_id, tag, y, idx)
