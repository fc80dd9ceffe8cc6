WITH truth AS (
  SELECT uid, tags AS truth_tags FROM (
    SELECT uid, tags, row_number() OVER (PARTITION BY uid ORDER BY coded_at DESC, tags DESC NULLS LAST,
                                         coder_id DESC NULLS LAST) AS rn
    FROM coded_answers) WHERE rn = 1)
SELECT s.run_id, s.round_id, s.uid, s.tag, s.proba,
       CASE WHEN list_contains(list_filter(list_transform(string_split(coalesce(t.truth_tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> ''), s.tag) THEN 1 ELSE 0 END AS y
FROM round_scores s JOIN truth t USING (uid)
