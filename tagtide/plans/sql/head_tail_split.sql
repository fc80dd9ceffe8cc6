SELECT id, CASE WHEN row_number() OVER (ORDER BY id) <= (SELECT count(*) // 2 FROM questions)
                  THEN 'head' ELSE 'tail' END AS part FROM questions
