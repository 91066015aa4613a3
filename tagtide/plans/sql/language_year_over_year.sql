WITH years AS (SELECT unnest(generate_series(min(annee), max(annee)))::INT AS annee FROM mentions),
series AS (
    SELECT annee, langage, count(id) AS nombre_questions
    FROM (FROM years, tracked_languages) LEFT JOIN mentions USING (annee, langage)
    GROUP BY ALL
)
SELECT *,
       nombre_questions / nullif(lag(nombre_questions) OVER in_order, 0) - 1 AS growth,
       (sum(nombre_questions) OVER in_order)::BIGINT AS running_total
FROM series
WINDOW in_order AS (PARTITION BY langage ORDER BY annee)
