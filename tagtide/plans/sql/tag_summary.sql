WITH long AS (SELECT DISTINCT uid, unnest(list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '')) AS tag FROM comments),
c AS (SELECT tag, count(*)::BIGINT AS n FROM long GROUP BY tag)
SELECT tag AS Tag_Name, n AS Pos_Count, n::DOUBLE / (SELECT count(DISTINCT uid) FROM comments) AS Pos_Rate,
       (row_number() OVER (ORDER BY n DESC, tag ASC))::INT AS rank
FROM c
