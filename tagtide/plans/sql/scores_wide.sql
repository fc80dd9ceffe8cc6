WITH w AS (SELECT run_id, round_id, uid,
       max(CASE WHEN tag = 'taste' THEN proba END) AS proba_taste,
       max(CASE WHEN tag = 'price' THEN proba END) AS proba_price,
       max(CASE WHEN tag = 'pet' THEN proba END) AS proba_pet
FROM round_scores WHERE tag IN ('taste', 'price', 'pet') GROUP BY ALL)
SELECT *, CASE WHEN proba_taste IS NULL THEN NULL WHEN proba_taste > 0.6 THEN 1 ELSE 0 END AS label_taste, CASE WHEN proba_price IS NULL THEN NULL WHEN proba_price > 0.6 THEN 1 ELSE 0 END AS label_price, CASE WHEN proba_pet IS NULL THEN NULL WHEN proba_pet > 0.6 THEN 1 ELSE 0 END AS label_pet FROM w
