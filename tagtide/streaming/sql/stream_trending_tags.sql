WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, creation_date) - to_hours(hours_back) AS window_start,
           tag_name, count(DISTINCT question_id) AS nombre_questions
    FROM message_tags, unnest([0, 6, 12, 18]) AS starts (hours_back)
    WHERE tag_name <> ''
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY nombre_questions DESC, tag_name))::INT
           AS place,
       tag_name, nombre_questions
FROM counts
QUALIFY place <= 5
