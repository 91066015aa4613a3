WITH placed AS (
    SELECT page_id, item_no, question_id,
           creation_epoch BETWEEN floor(epoch(run_at)) - 86400 AND floor(epoch(fetched_at))
               AS inside
    FROM daily_items
)
SELECT run_id,
       count(DISTINCT page_id) AS pages,
       count(item_no) AS item_count,
       count(*) FILTER (inside) AS in_window,
       count(*) FILTER (NOT inside) AS outside_window,
       count(item_no) FILTER (inside IS NULL) AS undated,
       count(question_id) - count(DISTINCT question_id) AS repeats
FROM daily_pages LEFT JOIN placed USING (page_id)
GROUP BY ALL
