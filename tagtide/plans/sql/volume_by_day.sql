SELECT jour, count(*) AS nombre_questions FROM questions WHERE annee >= 2017 GROUP BY ALL
