WITH answers AS (
  SELECT uid, tags FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST) AS rn
                         FROM coded_answers) WHERE rn = 1),
parsed AS (SELECT uid, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')), lambda x: x <> '') AS arr FROM answers),
used AS (SELECT tag, count(DISTINCT uid) AS n FROM (SELECT uid, unnest(arr) AS tag FROM parsed) GROUP BY tag),
best AS (SELECT tag, first_value(tag) OVER (PARTITION BY lower(tag) ORDER BY n DESC, tag) AS chosen FROM used),
places AS (SELECT uid, unnest(arr) AS tag, unnest(range(len(arr))) AS pos FROM parsed),
firsts AS (SELECT uid, chosen, min(pos) AS pos, bool_or(tag <> chosen) AS changed FROM places JOIN best USING (tag) GROUP BY uid, chosen),
again AS (SELECT uid, string_agg(chosen, ', ' ORDER BY pos) AS tags, bool_or(changed) AS changed FROM firsts GROUP BY uid)
SELECT uid, coalesce(g.tags, '') AS tags, coalesce(changed, false) AS changed FROM parsed LEFT JOIN again g USING (uid)
