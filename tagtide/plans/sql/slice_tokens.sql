WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
tok AS (SELECT uid, list_filter(string_split(translate(lower(coalesce(text, '')), {TOKFROM}, {TOKTO}), ' '), lambda w: w <> '') AS tokens FROM latest)
SELECT uid, tokens[3:6] AS piece, len(tokens[3:6])::INT AS n FROM tok
