SELECT mois, langage, nombre_questions FROM monthly_mentions
