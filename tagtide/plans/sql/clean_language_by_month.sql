WITH cleaned AS (
    SELECT mois, lower(trim(piece, ' ')) AS langage, count(DISTINCT id) AS distinct_ids
    FROM (SELECT id, mois, unnest(decoded_pieces) AS piece FROM questions)
    GROUP BY ALL
)
SELECT mois, langage,
       coalesce(nombre_questions, 0) AS raw_count,
       coalesce(distinct_ids, 0) AS clean_count,
       clean_count - raw_count AS difference
FROM monthly_mentions FULL JOIN cleaned USING (mois, langage)
WHERE langage IN (SELECT langage FROM tracked_languages)
