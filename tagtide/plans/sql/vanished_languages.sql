WITH months AS (
    SELECT unnest(generate_series(min(mois), max(mois), INTERVAL 1 MONTH))::DATE AS last_month
    FROM mentions
),
trailing_years AS (
    SELECT langage, last_month,
           sum(if(date_diff('month', mois, last_month) BETWEEN 0 AND 11,
                  nombre_questions, 0))::BIGINT
               AS total
    FROM months, monthly_mentions
    GROUP BY ALL
)
SELECT langage,
       first(last_month ORDER BY total DESC, last_month) AS peak_month,
       max(total) AS peak_count,
       arg_max(total, last_month) AS recent_count,
       last_seen
FROM trailing_years
JOIN (SELECT langage, max(jour) AS last_seen FROM mentions GROUP BY ALL) USING (langage)
GROUP BY ALL
HAVING recent_count * 10 <= peak_count
