SELECT jour, count(*) AS nombre_questions
FROM tag_pieces
WHERE langage = 'python' AND annee >= 2017
GROUP BY ALL
