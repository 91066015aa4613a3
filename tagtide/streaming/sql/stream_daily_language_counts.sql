SELECT creation_date::DATE AS jour, langage, count(DISTINCT question_id) AS nombre_questions
FROM message_tags JOIN focus_languages ON langage = tag_name
GROUP BY ALL
