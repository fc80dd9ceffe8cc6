SELECT run_id, round_id, uid, tag, proba FROM round_scores WHERE tag IN ('taste', 'price', 'pet')
