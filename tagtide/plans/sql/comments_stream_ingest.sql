WITH n AS (SELECT uid, count(*)::BIGINT AS n_rows FROM comments GROUP BY uid),
latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1)
SELECT l.uid, l.text, l.tags, l.survey_id, l.received_at, n.n_rows FROM latest l JOIN n USING (uid)
