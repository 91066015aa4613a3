WITH yearly AS (SELECT tag_name, annee, count(*) AS n FROM question_tags GROUP BY ALL),
compared AS (
    SELECT tag_name, annee, yearly.n AS nombre_questions, coalesce(earlier.n, 0) AS previous_count
    FROM yearly
    LEFT JOIN (SELECT * REPLACE (annee + 1 AS annee) FROM yearly) earlier USING (tag_name, annee)
    WHERE annee >= 2009 AND tag_name NOT IN (SELECT langage FROM tracked_languages)
)
SELECT annee,
       (row_number() OVER (
           PARTITION BY annee ORDER BY nombre_questions - previous_count DESC, tag_name
       ))::INT AS place,
       tag_name, nombre_questions, previous_count, first_seen
FROM compared
JOIN (SELECT tag_name, min(jour) AS first_seen FROM question_tags GROUP BY ALL) USING (tag_name)
WHERE nombre_questions > previous_count
QUALIFY place <= 20
