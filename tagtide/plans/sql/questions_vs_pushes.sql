SELECT mois, langage, nombre_questions, nb_push
FROM (SELECT * REPLACE (lower(langage) AS langage) FROM monthly_mentions)
FULL JOIN (SELECT * REPLACE (lower(langage) AS langage) FROM push_activity) USING (mois, langage)
