SELECT *,
       row_number() OVER (PARTITION BY langage ORDER BY creation_date, question_id)
           AS crawl_position
FROM (
    SELECT langage, question_id, min(creation_date) AS creation_date, count(*) AS copies
    FROM backfill_items
    WHERE question_id IS NOT NULL
      AND creation_epoch BETWEEN 1664085392 AND 1781686510
      AND list_contains(item -> '$.tags[*]', to_json(langage))
    GROUP BY ALL
)
