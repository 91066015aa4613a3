SELECT mois, langage,
       count(*) AS nombre_questions,
       count(*) FILTER (file_name <> 'questions.parquet') AS added
FROM mentions
GROUP BY ALL
