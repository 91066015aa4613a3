WITH pushed AS (
    SELECT date_trunc('month', mois) AS push_month, lower(langage) AS langage, sum(nb_push) AS total
    FROM push_activity
    WHERE nb_push IS NOT NULL
    GROUP BY ALL
)
SELECT langage,
       date_diff('month', mois, push_month)::INT AS lag_months,
       count(*) AS pair_count,
       if(count(*) >= 3 AND count(DISTINCT nombre_questions) > 1 AND count(DISTINCT total) > 1,
          corr(nombre_questions, total), NULL) AS correlation
FROM monthly_mentions JOIN pushed USING (langage)
WHERE lag_months BETWEEN -12 AND 12
GROUP BY langage, lag_months
