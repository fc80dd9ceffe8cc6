WITH run AS (SELECT min(run_id) AS run_id FROM round_labels),
lr AS (SELECT max(l.round_id) AS round_id FROM round_labels l JOIN run USING (run_id)),
rows0 AS (SELECT DISTINCT l.uid, l.tags FROM round_labels l JOIN run USING (run_id) JOIN lr USING (round_id)),
rows AS (SELECT uid, first(tags) AS tags FROM rows0 GROUP BY uid),
long AS (SELECT uid, unnest(list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '')) AS tag FROM rows),
top3 AS (SELECT tag FROM (SELECT tag, count(DISTINCT uid) AS n FROM long GROUP BY tag) ORDER BY n DESC, tag LIMIT 3),
t AS (SELECT round_even(0.1 * count(*), 0)::BIGINT AS t FROM rows),
tried AS (SELECT top3.tag, r.uid, a.attempt,
                 CASE WHEN list_contains(list_filter(list_transform(string_split(coalesce(r.tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> ''), top3.tag) THEN 1 ELSE 0 END AS y,
                 md5('7' || ':' || top3.tag || ':' || a.attempt::VARCHAR || ':' || r.uid::VARCHAR) AS h
          FROM rows r CROSS JOIN top3 CROSS JOIN (SELECT unnest(range(0, 50)) AS attempt) a),
num AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY tag, attempt ORDER BY h, uid) <= (SELECT t FROM t)
                       THEN 'test' ELSE 'train' END AS split FROM tried),
ok AS (SELECT tag, min(attempt) AS attempt FROM (
         SELECT tag, attempt FROM num GROUP BY ALL
         HAVING sum(CASE WHEN split = 'test' AND y = 1 THEN 1 ELSE 0 END) > 0 AND sum(CASE WHEN split = 'test' AND y = 0 THEN 1 ELSE 0 END) > 0
            AND sum(CASE WHEN split = 'train' AND y = 1 THEN 1 ELSE 0 END) > 0 AND sum(CASE WHEN split = 'train' AND y = 0 THEN 1 ELSE 0 END) > 0)
       GROUP BY tag)
SELECT n.tag, n.split, count(*)::BIGINT AS n, sum(y)::BIGINT AS n_pos, (count(*) - sum(y))::BIGINT AS n_neg, min(n.attempt)::INT AS attempt
FROM num n JOIN ok USING (tag, attempt) GROUP BY n.tag, n.split
UNION ALL
SELECT tag, 'skipped', count(*)::BIGINT, sum(y)::BIGINT, (count(*) - sum(y))::BIGINT, NULL::INT
FROM num WHERE attempt = 0 AND tag NOT IN (SELECT tag FROM ok) GROUP BY tag
