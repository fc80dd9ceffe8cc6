WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
top AS (SELECT *, (row_number() OVER (PARTITION BY run_id, round_id, tag ORDER BY uid))::INT AS rank
        FROM round_scores WHERE proba > 0.6)
SELECT t.run_id, t.round_id, t.tag, t.rank, t.uid, t.proba, l.text
FROM top t LEFT JOIN latest l USING (uid) WHERE t.rank <= 10
