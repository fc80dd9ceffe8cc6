WITH p AS (SELECT uid, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '') AS t FROM comments)
SELECT uid, max(CASE WHEN list_contains(t, 'taste') THEN 1 ELSE 0 END)::INT AS Tag_taste,
       max(CASE WHEN list_contains(t, 'price') THEN 1 ELSE 0 END)::INT AS Tag_price,
       max(CASE WHEN list_contains(t, 'pet') THEN 1 ELSE 0 END)::INT AS Tag_pet
FROM p GROUP BY uid
