WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
tok AS (SELECT uid, list_filter(string_split(translate(lower(coalesce(text, '')), {TOKFROM}, {TOKTO}), ' '), lambda w: w <> '') AS tokens FROM latest),
p AS (SELECT uid, tokens, len(tokens) AS L, ('0x' || substr(md5('7' || ':' || uid::VARCHAR || ':' || 'a'), 1, 8))::BIGINT AS x, ('0x' || substr(md5('7' || ':' || uid::VARCHAR || ':' || 'b'), 1, 8))::BIGINT AS y FROM tok),
q AS (SELECT *, CASE WHEN L > 1 THEN x % L END AS pa, CASE WHEN L > 1 THEN y % (L - 1) END AS pb0 FROM p),
r AS (SELECT *, CASE WHEN pb0 >= pa THEN pb0 + 1 ELSE pb0 END AS pb FROM q)
SELECT uid, (CASE WHEN L <= 1 THEN 0 ELSE least(pa, pb) END)::INT AS start,
       (CASE WHEN L <= 1 THEN L ELSE greatest(pa, pb) END)::INT AS "end",
       CASE WHEN L <= 1 THEN tokens ELSE tokens[least(pa, pb) + 1 : greatest(pa, pb)] END AS slice
FROM r
