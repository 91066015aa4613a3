WITH arrivals AS (
    SELECT creation_date::DATE AS jour, question_id, min(publish_time) AS first_published
    FROM messages
    WHERE question_id IS NOT NULL AND creation_date IS NOT NULL
    GROUP BY ALL
)
SELECT jour,
       count(*) FILTER (first_published < jour + 2) AS on_time,
       count(*) FILTER (first_published >= jour + 2) AS late
FROM arrivals
WHERE jour + 2 <= (SELECT max(publish_time) FROM question_messages)
GROUP BY ALL
