SELECT creation_date::DATE AS jour,
       count(*) FILTER (NOT is_added) AS rows_before,
       count(*) FILTER (is_added) AS rows_added,
       count(*) AS rows_after,
       count(DISTINCT id) AS questions_after
FROM (
    SELECT id, creation_date, false AS is_added FROM lake_questions
    UNION ALL
    SELECT id, creation_date, true
    FROM stored_questions
    WHERE creation_date >= DATE '2022-09-01' AND id NOT IN (SELECT id FROM lake_questions)
)
GROUP BY ALL
