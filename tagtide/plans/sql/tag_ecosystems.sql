WITH RECURSIVE strong_links AS MATERIALIZED (
    FROM tag_links WHERE together >= 2 AND together * 20 >= count_a + count_b - together
),
reachable (tag_name, other) AS (
    SELECT tag_name, tag_name FROM tag_counts
    UNION
    SELECT tag_name, tag_b FROM reachable JOIN strong_links ON tag_a = other
)
SELECT own.tag_name, own.nombre_questions,
       first(other ORDER BY theirs.nombre_questions DESC, other) AS ecosystem,
       count(*) AS ecosystem_size
FROM reachable
JOIN tag_counts own USING (tag_name)
JOIN tag_counts theirs ON theirs.tag_name = other
GROUP BY ALL
