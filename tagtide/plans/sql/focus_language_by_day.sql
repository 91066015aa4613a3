SELECT jour, langage, count(*) AS nombre_questions FROM focus_mentions GROUP BY ALL
