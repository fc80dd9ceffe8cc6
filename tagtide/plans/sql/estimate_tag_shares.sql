WITH answers AS (
  SELECT uid, tags FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST) AS rn
                         FROM coded_answers) WHERE rn = 1),
run AS (SELECT min(run_id) AS run_id FROM round_scores),
rnd AS (SELECT max(round_id) AS round_id FROM round_scores JOIN run USING (run_id)),
labels AS (SELECT DISTINCT uid, tags FROM round_labels JOIN run USING (run_id) JOIN rnd USING (round_id)),
rows AS (SELECT s.tag, s.proba, l.uid IS NULL AS rest, list_contains(list_filter(list_transform(string_split(coalesce(l.tags, ''), ','), lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')), lambda x: x <> ''), s.tag) AS labelled,
                CASE WHEN l.uid IS NULL AND a.uid IS NOT NULL THEN list_contains(list_filter(list_transform(string_split(coalesce(a.tags, ''), ','), lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')), lambda x: x <> ''), s.tag)::INT - s.proba END AS d
         FROM round_scores s JOIN run USING (run_id) JOIN rnd USING (round_id) LEFT JOIN labels l USING (uid) LEFT JOIN answers a USING (uid)),
sums AS (SELECT tag, count(*) AS big_n, count(d) AS n, count(*) FILTER (WHERE rest) AS m, count(*) FILTER (WHERE NOT rest AND labelled) AS l,
                avg((proba > 0.6)::INT) AS model_share, avg(proba) FILTER (WHERE rest) AS mp, avg(d) AS md, var_samp(d) AS v FROM rows GROUP BY tag)
SELECT tag, big_n AS n_scored, n AS n_checked, model_share, CASE WHEN n >= 2 THEN (l + m * (mp + md)) / big_n END AS share,
       CASE WHEN n >= 2 THEN 1.96 * (m / big_n) * sqrt((1 - n / m) * v / n) END AS margin
FROM sums
