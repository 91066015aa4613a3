SELECT *, creation_date::DATE AS jour, date_trunc('month', creation_date)::DATE AS mois
FROM stored_questions
WHERE creation_date::DATE BETWEEN DATE '2022-09-01' AND DATE '2026-06-16'
