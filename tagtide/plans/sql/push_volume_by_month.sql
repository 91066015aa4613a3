SELECT mois, lang_name AS langage, count(DISTINCT event_id) AS nb_push
FROM pushes JOIN repo_entries USING (repo_name)
GROUP BY ALL
