WITH latest AS (
  SELECT uid, coder_id, (max({'t': coded_at, 'g': tags})).g AS tags FROM coded_answers GROUP BY uid, coder_id),
coders AS (SELECT uid, count(*) AS n_coders FROM latest GROUP BY uid HAVING count(*) >= 2),
parsed AS (
  SELECT uid, coder_id,
         list_distinct(list_filter(list_transform(string_split(coalesce(tags, ''), ','),
                 lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')), lambda x: x <> '')) AS arr
  FROM latest),
given AS (SELECT uid, tag, count(*) AS n_gave FROM (SELECT uid, coder_id, unnest(arr) AS tag FROM parsed) GROUP BY uid, tag),
per AS (SELECT c.uid, c.n_coders, g.tag, g.n_gave FROM coders c LEFT JOIN given g ON c.uid = g.uid)
SELECT uid, n_coders::BIGINT AS n_coders, count(tag)::BIGINT AS n_tags,
       sum(CASE WHEN n_gave = n_coders THEN 1 ELSE 0 END)::BIGINT AS n_agreed,
       CASE WHEN count(tag) = 0 THEN 1.0 ELSE sum(CASE WHEN n_gave = n_coders THEN 1 ELSE 0 END) / count(tag) END AS jaccard,
       coalesce(array_to_string(list_sort(list(tag) FILTER (WHERE tag IS NOT NULL AND n_gave <> n_coders)), ', '), '') AS disputed
FROM per GROUP BY uid, n_coders
