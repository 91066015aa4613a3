SELECT *, DATE '2026-06-01' AS mois, DATE '2026-06-17' AS jour
FROM stored_questions
WHERE creation_date::DATE = DATE '2026-06-17'
