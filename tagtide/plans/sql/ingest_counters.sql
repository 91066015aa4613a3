WITH outcomes AS (
    SELECT publish_time::DATE AS jour,
           CASE WHEN NOT is_valid THEN 'rejected'
                WHEN question_id IN (SELECT id FROM stored_questions) THEN 'already_stored'
                WHEN row_number() OVER (
                    PARTITION BY is_valid, question_id ORDER BY publish_time) = 1
                    THEN 'inserted'
                ELSE 'repeat'
           END AS outcome
    FROM messages
)
SELECT jour,
       count(*) AS attempted,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'already_stored') AS already_stored,
       count(*) FILTER (outcome = 'repeat') AS repeats
FROM outcomes
GROUP BY ALL
