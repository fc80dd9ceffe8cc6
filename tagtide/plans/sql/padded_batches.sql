WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
tok AS (SELECT uid, list_filter(string_split(translate(lower(coalesce(text, '')), {TOKFROM}, {TOKTO}), ' '), lambda w: w <> '') AS tokens FROM latest),
w AS (SELECT uid, unnest(tokens) AS word, unnest(range(0, len(tokens))) AS pos FROM tok),
c AS (SELECT word, count(*)::BIGINT AS n, min(uid) AS fu FROM w GROUP BY word),
fa AS (SELECT w.word, min(w.pos) AS fp FROM w JOIN c ON w.word = c.word AND w.uid = c.fu GROUP BY w.word),
v AS (SELECT c.word, c.n, (row_number() OVER (ORDER BY c.n DESC, c.fu, fa.fp))::INT AS idx FROM c JOIN fa USING (word)),
vocab AS (SELECT * FROM v WHERE idx < 100000),
seq AS (SELECT w.uid, list(vocab.idx ORDER BY w.pos) AS seq FROM w JOIN vocab USING (word) GROUP BY w.uid),
s AS (SELECT t.uid, coalesce(seq.seq, []::INT[]) AS seq FROM tok t LEFT JOIN seq USING (uid)),
b AS (SELECT uid, seq, ((row_number() OVER (ORDER BY md5('7' || ':' || uid::VARCHAR), uid) - 1) // 100)::BIGINT AS batch FROM s),
l AS (SELECT batch, max(len(seq)) AS L FROM b GROUP BY batch)
SELECT b.uid, b.batch, list_concat(b.seq, list_transform(range(0, l.L - len(b.seq)), lambda x: 0)) AS padded
FROM b JOIN l USING (batch)
