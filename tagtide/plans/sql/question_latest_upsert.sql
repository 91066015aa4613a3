WITH latest AS (
    FROM messages
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY publish_time DESC, message_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stored_questions WHERE id NOT IN (SELECT question_id FROM latest)
UNION ALL
SELECT question_id, m.title, coalesce(s.creation_date, m.creation_date), m.tags, m.score,
       m.answer_count, if(s.id IS NULL, 'inserted', 'updated')
FROM latest m LEFT JOIN stored_questions s ON s.id = question_id
