WITH observations AS (
    SELECT id, title,
           if(tags LIKE '{%}', replace(replace(tags[2:-2], '"', ''), ',', '|'), tags) AS tags,
           score, answer_count, NULL::TIMESTAMP AS publish_time, NULL::BIGINT AS message_id
    FROM stored_questions
    UNION ALL
    SELECT question_id, title, tags, score, answer_count, publish_time, message_id
    FROM messages
    WHERE is_valid
),
changes AS (
    SELECT *, to_json([title, tags, score::TEXT, answer_count::TEXT])::TEXT AS content
    FROM observations
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY id ORDER BY publish_time NULLS FIRST, message_id)
)
SELECT id, (row_number() OVER in_order)::INT AS version_no, title, tags, score, answer_count,
       publish_time AS valid_from,
       lead(publish_time) OVER in_order AS valid_to,
       version_no > 1 AND tags IS DISTINCT FROM lag(tags) OVER in_order AS retagged
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY publish_time NULLS FIRST, message_id)
