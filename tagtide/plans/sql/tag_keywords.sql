WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
answers AS (
  SELECT uid, tags FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST) AS rn
                         FROM coded_answers) WHERE rn = 1),
records AS (SELECT uid, list_distinct(list_filter(list_transform(string_split(coalesce(a.tags, ''), ','), lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')), lambda x: x <> '')) AS tags,
                   list_distinct(list_filter(string_split(translate(lower(coalesce(l.text, '')), {TOKFROM}, {TOKTO}), ' '), lambda w: w <> '')) AS words
            FROM latest l JOIN answers a USING (uid)),
total AS (SELECT count(*)::DOUBLE AS n FROM records),
t AS (SELECT tag, count(*) AS n_tag FROM (SELECT unnest(tags) AS tag FROM records) GROUP BY tag),
w AS (SELECT word, count(*) AS n_word FROM (SELECT unnest(words) AS word FROM records) GROUP BY word),
b AS (SELECT tag, word, count(*) AS n_both FROM (SELECT tag, unnest(words) AS word FROM (SELECT unnest(tags) AS tag, words FROM records)) GROUP BY tag, word),
cells AS (SELECT *, unnest([[n_both, n_tag, n_word], [n_tag - n_both, n_tag, n - n_word], [n_word - n_both, n - n_tag, n_word],
                            [n - n_tag - n_word + n_both, n - n_tag, n - n_word]]) AS c
          FROM b JOIN t USING (tag) JOIN w USING (word), total WHERE n_both * n > n_tag * n_word),
scored AS (SELECT tag, word, n_tag, n_word, n_both, 2 * sum(CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * n / (c[2] * c[3])) ELSE 0 END) AS score
           FROM cells GROUP BY ALL)
SELECT tag, word, (row_number() OVER (PARTITION BY tag ORDER BY round(score, 6) DESC, word))::INT AS rank, n_tag, n_word, n_both, score
FROM scored QUALIFY rank <= 20
