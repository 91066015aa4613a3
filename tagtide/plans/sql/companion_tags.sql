WITH language_questions AS (
    SELECT langage, annee, tag_list, count(*) OVER (PARTITION BY langage, annee) AS total
    FROM question_tags JOIN tracked_languages ON langage = tag_name
)
SELECT langage, annee,
       (row_number() OVER (PARTITION BY langage, annee ORDER BY count(*) DESC, companion))::INT
           AS place,
       companion,
       count(*) AS nombre_questions,
       count(*) / total AS language_share
FROM (SELECT langage, annee, total, unnest(tag_list) AS companion FROM language_questions)
WHERE companion <> langage
GROUP BY langage, annee, total, companion
QUALIFY place <= 10
