WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
tok AS (SELECT uid, list_filter(string_split(translate(lower(coalesce(text, '')), {TOKFROM}, {TOKTO}), ' '), lambda w: w <> '') AS tokens FROM latest),
words AS (SELECT DISTINCT unnest(tokens) AS word FROM tok)
SELECT w.word, v.word IS NOT NULL AS known,
       coalesce(v.vector, list_transform(range(0, 300), lambda x: 0.0::FLOAT)) AS vector
FROM words w LEFT JOIN word_vectors v USING (word)
