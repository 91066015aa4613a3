-- Every subset of a question's tags is one bit mask.
WITH subsets AS (
    SELECT list_filter(list_sort(tag_list), lambda tag, place: (mask >> (place - 1)) & 1 = 1)
        AS stack
    FROM (SELECT tag_list, unnest(range(1::BIGINT << len(tag_list))) AS mask FROM questions)
)
SELECT array_to_string(stack, '|') AS tag_set,
       len(stack)::INT AS set_size,
       count(*) AS nombre_questions,
       count(*) / (SELECT count(*) FROM questions) AS support
FROM subsets
WHERE len(stack) >= 2
GROUP BY stack
HAVING count(*) >= 3 AND count(*) * 10000 >= (SELECT count(*) FROM questions)
