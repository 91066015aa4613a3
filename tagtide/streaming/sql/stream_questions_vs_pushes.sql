WITH asked AS (
    SELECT creation_date::DATE AS jour, tag_name AS langage,
           count(DISTINCT question_id) AS nombre_questions
    FROM message_tags
    GROUP BY ALL
),
pushed AS (SELECT jour, langage, count(*) AS nb_push FROM language_pushes GROUP BY ALL)
SELECT jour, langage, nombre_questions, nb_push
FROM asked FULL JOIN pushed USING (jour, langage)
WHERE langage IN (SELECT langage FROM tracked_languages)
