SELECT folder_month, id, title, creation_date, tags, score, answer_count, count(*) AS copies
FROM lake_questions
GROUP BY ALL
