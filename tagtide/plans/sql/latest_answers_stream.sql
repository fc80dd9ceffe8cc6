WITH a AS (SELECT *, count(*) OVER (PARTITION BY uid) AS n,
            row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST, coder_id DESC NULLS LAST) AS rn
           FROM coded_answers),
b AS (SELECT uid, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '') AS t, coder_id, coded_at, n FROM a WHERE rn = 1)
SELECT uid, array_to_string(list_filter(t, lambda x, i: list_position(t, x) = i), ', ') AS tags, coder_id, coded_at, n::BIGINT AS n_answers FROM b
