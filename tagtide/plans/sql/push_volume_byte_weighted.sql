WITH weights AS (
    SELECT repo_name, lower(lang_name) AS langage,
           byte_count / sum(byte_count) OVER (PARTITION BY repo_name) AS weight
    FROM repo_entries
    WHERE byte_count > 0
)
SELECT mois, langage, fsum(weight) AS weighted_pushes, count(DISTINCT repo_name) AS repo_count
FROM pushes JOIN weights USING (repo_name)
GROUP BY ALL
