SELECT id, title, creation_date, tags, score, answer_count FROM questions
