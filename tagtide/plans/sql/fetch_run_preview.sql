SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY creation_date DESC, page_id, item_no))::INT
           AS place,
       question_id, creation_date, title
FROM daily_items
WHERE question_id IS NOT NULL AND creation_date IS NOT NULL
QUALIFY place <= 5
