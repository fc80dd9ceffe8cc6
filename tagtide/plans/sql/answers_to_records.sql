SELECT uid AS UID, text AS Text, '' AS Tags FROM comments
ORDER BY uid ASC NULLS FIRST, received_at ASC NULLS FIRST, text ASC NULLS FIRST, tags ASC NULLS FIRST, survey_id ASC NULLS FIRST
LIMIT 100
