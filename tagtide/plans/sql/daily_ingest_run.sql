SELECT *, creation_date::DATE = DATE '2026-06-17' AS exported
FROM (
    SELECT *, false AS inserted FROM stored_questions
    UNION ALL
    SELECT question_id, title, creation_date, tags, score, answer_count, true
    FROM daily_items
    WHERE is_valid AND question_id NOT IN (SELECT id FROM stored_questions)
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY page_id, item_no) = 1
)
