WITH best_copies AS (
    FROM mentions
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY langage, annee, id ORDER BY score DESC, title NULLS LAST) = 1
)
SELECT langage, annee,
       (row_number() OVER (PARTITION BY langage, annee ORDER BY score DESC, id))::INT AS place,
       id, score, title
FROM best_copies
QUALIFY place <= 10
