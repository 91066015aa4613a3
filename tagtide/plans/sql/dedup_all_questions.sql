SELECT id, title, creation_date, tags, score, answer_count, origin,
       count(*) OVER (PARTITION BY id) AS copies
FROM questions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY origin = 'lake', folder_month, file_name) = 1
