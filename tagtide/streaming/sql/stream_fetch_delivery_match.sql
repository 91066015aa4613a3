SELECT f.page_id, f.question_id, f.fetched_at,
       count(DISTINCT m.message_id) AS message_count, min(m.publish_time) AS first_published
FROM daily_items f
LEFT JOIN messages m
    ON m.question_id = f.question_id
    AND m.publish_time BETWEEN f.fetched_at AND f.fetched_at + INTERVAL 1 HOUR
WHERE f.question_id IS NOT NULL
GROUP BY ALL
