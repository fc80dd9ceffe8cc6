WITH latest AS (
  SELECT uid, text, tags, survey_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY received_at DESC, text DESC NULLS LAST,
                                 tags DESC NULLS LAST, survey_id DESC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1),
run AS (SELECT min(run_id) AS run_id FROM round_scores),
rnd AS (SELECT max(s.round_id) AS round_id FROM round_scores s JOIN run USING (run_id)),
w AS (SELECT uid,
        max(CASE WHEN tag = 'taste' THEN proba END) AS proba_taste,
        max(CASE WHEN tag = 'price' THEN proba END) AS proba_price,
        max(CASE WHEN tag = 'pet' THEN proba END) AS proba_pet
      FROM round_scores s JOIN run USING (run_id) JOIN rnd USING (round_id) GROUP BY uid)
SELECT l.text AS Text, l.uid AS UID, coalesce(l.tags, '') AS Tags, w.proba_taste, w.proba_price, w.proba_pet,
       CASE WHEN proba_taste IS NULL THEN NULL WHEN proba_taste > 0.6 THEN 1 ELSE 0 END AS label_taste, CASE WHEN proba_price IS NULL THEN NULL WHEN proba_price > 0.6 THEN 1 ELSE 0 END AS label_price, CASE WHEN proba_pet IS NULL THEN NULL WHEN proba_pet > 0.6 THEN 1 ELSE 0 END AS label_pet
FROM latest l LEFT JOIN w USING (uid)
