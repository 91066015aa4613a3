WITH store AS (
    SELECT creation_date, tags
    FROM backfill_items JOIN tracked_languages USING (langage)
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY page_id, item_no) = 1
),
rebuilt AS (
    SELECT creation_date, tags FROM history
    UNION ALL
    FROM store WHERE creation_date >= DATE '2022-09-01' AND creation_date < DATE '2026-06-17'
)
SELECT date_trunc('month', creation_date)::DATE AS mois, langage, count(*) AS nombre_questions
FROM (SELECT creation_date, unnest(string_split(tags, '|')) AS langage FROM rebuilt)
JOIN tracked_languages USING (langage)
GROUP BY ALL
