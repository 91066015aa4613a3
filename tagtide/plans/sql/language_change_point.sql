WITH recent AS (FROM monthly_mentions WHERE year(mois) >= 2017),
months AS (
    SELECT unnest(generate_series(DATE '2017-01-01', max(mois), INTERVAL 1 MONTH))::DATE AS mois
    FROM recent
),
series AS (
    SELECT langage, mois, coalesce(nombre_questions, 0) AS y
    FROM (SELECT DISTINCT langage, months.mois FROM recent, months)
    LEFT JOIN recent USING (langage, mois)
),
splits AS (
    SELECT langage, cut.mois AS break_month,
           count(*) FILTER (series.mois < cut.mois) AS n1,
           count(*) FILTER (series.mois >= cut.mois) AS n2,
           sum(y) FILTER (series.mois < cut.mois) AS sum1,
           sum(y) FILTER (series.mois >= cut.mois) AS sum2,
           (sum(y * y) * n1 * n2 - sum1 * sum1 * n2 - sum2 * sum2 * n1) / (n1 * n2) AS deviation
    FROM series, months cut
    GROUP BY langage, cut.mois
    HAVING n1 >= 6 AND n2 >= 6
)
SELECT langage, break_month, sum1 / n1 AS mean_before, sum2 / n2 AS mean_after
FROM splits
QUALIFY row_number() OVER (PARTITION BY langage ORDER BY deviation, break_month) = 1
