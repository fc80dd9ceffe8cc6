WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
s AS (SELECT uid, list_filter(string_split_regex(text, '[.!?]+[ \t\n]*'), lambda x: x <> '') AS parts FROM latest WHERE text IS NOT NULL)
SELECT uid, unnest(range(0, len(parts)))::INT AS pos, unnest(parts) AS sentence FROM s
