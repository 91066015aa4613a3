WITH ranked AS (
    SELECT *,
           nombre_questions / sum(nombre_questions) OVER (PARTITION BY mois) AS mention_share,
           (rank() OVER (PARTITION BY mois ORDER BY nombre_questions DESC))::INT AS month_rank
    FROM monthly_mentions
)
SELECT ranked.*, earlier.month_rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier
    ON earlier.langage = ranked.langage AND earlier.mois = ranked.mois - INTERVAL 1 MONTH
