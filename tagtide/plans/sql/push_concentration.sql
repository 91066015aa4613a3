SELECT mois, langage,
       sum(n)::BIGINT AS nb_push,
       count(*) AS repo_count,
       first(repo_name ORDER BY n DESC, repo_name) AS top_repo,
       max(n) / sum(n) AS top_share,
       median(n) AS median_pushes
FROM (SELECT mois, langage, repo_name, count(*) AS n FROM language_pushes GROUP BY ALL)
GROUP BY ALL
