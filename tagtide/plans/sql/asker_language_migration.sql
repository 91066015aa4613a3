WITH main_languages AS (
    SELECT owner_user_id, annee, langage
    FROM history_languages
    WHERE owner_user_id IS NOT NULL
    GROUP BY owner_user_id, annee, langage
    QUALIFY row_number() OVER (
        PARTITION BY owner_user_id, annee ORDER BY count(*) DESC, langage) = 1
),
moves AS (
    SELECT annee,
           lag(langage) OVER (PARTITION BY owner_user_id ORDER BY annee) AS from_language,
           langage AS to_language
    FROM main_languages
)
SELECT *, count(*) AS askers,
       count(*) / sum(count(*)) OVER (PARTITION BY annee, from_language) AS move_share
FROM moves
WHERE from_language IS NOT NULL
GROUP BY annee, from_language, to_language
