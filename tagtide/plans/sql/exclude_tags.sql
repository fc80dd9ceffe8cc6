SELECT id, tag FROM question_tags WHERE tag IS NULL OR tag NOT IN ('general', 'c#')
