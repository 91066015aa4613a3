SELECT *,
       together / (count_a + count_b - together) AS jaccard,
       together * (SELECT count(*) FROM questions) / (count_a * count_b) AS lift
FROM tag_links
WHERE tag_a < tag_b AND together >= 3
