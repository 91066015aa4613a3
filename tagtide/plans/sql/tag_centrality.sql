WITH RECURSIVE steps AS MATERIALIZED (
    SELECT tag_a, tag_b, together / sum(together) OVER (PARTITION BY tag_a) AS chance,
           count(DISTINCT tag_a) OVER () AS n
    FROM tag_links
),
ranks (pass, tag_name, neighbours, centrality) AS (
    SELECT 0, tag_a, count(*), 1 / n FROM steps GROUP BY tag_a, n
    UNION ALL
    SELECT pass + 1, tag_b, count(*), 0.15 / n + 0.85 * sum(centrality * chance)
    FROM ranks JOIN steps ON tag_a = tag_name
    WHERE pass < 20
    GROUP BY pass, tag_b, n
)
SELECT tag_name, neighbours, centrality FROM ranks WHERE pass = 20
