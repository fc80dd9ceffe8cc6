WITH p AS (SELECT DISTINCT run_id, round_id, uid, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '') AS t FROM round_labels),
tg AS (SELECT DISTINCT run_id, round_id, unnest(t) AS tag FROM p),
rows AS (SELECT p.run_id, p.round_id, tg.tag, p.uid, CASE WHEN list_contains(p.t, tg.tag) THEN 1 ELSE 0 END AS y
         FROM p JOIN tg USING (run_id, round_id)),
sz AS (SELECT run_id, round_id, tag, count(*) AS N, sum(y) AS P FROM rows GROUP BY ALL)
SELECT r.run_id, r.round_id, r.tag, r.uid, r.y,
       sz.N::DOUBLE / (2.0 * CASE WHEN r.y = 1 THEN sz.P ELSE sz.N - sz.P END) AS weight
FROM rows r JOIN sz USING (run_id, round_id, tag)
