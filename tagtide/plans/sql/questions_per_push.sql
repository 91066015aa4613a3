SELECT mois, langage, origin,
       coalesce(nombre_questions, 0) AS nombre_questions,
       nb_push,
       1000 * coalesce(nombre_questions, 0) / nb_push AS per_thousand_pushes
FROM extended_pushes LEFT JOIN monthly_mentions USING (mois, langage)
WHERE nb_push > 0 AND langage IN (SELECT langage FROM tracked_languages)
