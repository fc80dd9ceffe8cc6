SELECT DISTINCT unnest(list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '')) AS tag FROM comments
