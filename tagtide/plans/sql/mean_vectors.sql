WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
tok AS (SELECT uid, list_filter(string_split(translate(lower(coalesce(text, '')), {TOKFROM}, {TOKTO}), ' '), lambda w: w <> '') AS tokens FROM latest),
w AS (SELECT uid, unnest(tokens) AS word FROM tok),
j AS (SELECT w.uid, v.vector FROM w JOIN word_vectors v USING (word)),
e AS (SELECT uid, unnest(vector)::DOUBLE AS x, unnest(range(0, len(vector))) AS i FROM j),
m AS (SELECT uid, i, avg(x) AS mx FROM e GROUP BY ALL),
mv AS (SELECT uid, list(mx ORDER BY i) AS vector FROM m GROUP BY ALL),
nf AS (SELECT uid, count(*)::INT AS n_found FROM j GROUP BY ALL)
SELECT t.uid, coalesce(nf.n_found, 0)::INT AS n_found, mv.vector FROM tok t LEFT JOIN nf USING (uid) LEFT JOIN mv USING (uid)
