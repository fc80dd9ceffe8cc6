SELECT id, tag FROM question_tags WHERE id IN (SELECT id FROM questions WHERE score >= 10)
