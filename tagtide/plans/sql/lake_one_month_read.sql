SELECT id, title, creation_date, tags, score, answer_count, creation_date::DATE AS jour
FROM lake_questions
WHERE strftime(creation_date, '%Y-%m') = '2026-06'
