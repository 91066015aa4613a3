WITH days AS (
    SELECT unnest(generate_series(DATE '2017-01-01', max(jour), INTERVAL 1 DAY))::DATE AS jour
    FROM questions
),
series AS (SELECT jour, count(id) AS n FROM days LEFT JOIN questions USING (jour) GROUP BY ALL)
SELECT jour,
       n AS nombre_questions,
       if(count(*) OVER one_week = 7, sum(n) OVER one_week / 7, NULL) AS mean_7,
       if(count(*) OVER four_weeks = 28, sum(n) OVER four_weeks / 28, NULL) AS mean_28,
       if(count(*) OVER same_weekday = 7, median(n) OVER same_weekday, NULL)::BIGINT AS usual,
       CASE WHEN usual > 0 AND n > 2 * usual THEN 'spike' WHEN n < usual / 2 THEN 'drop' END
           AS anomaly
FROM series
WINDOW one_week AS (ORDER BY jour ROWS 6 PRECEDING),
       four_weeks AS (ORDER BY jour ROWS 27 PRECEDING),
       same_weekday AS (
           PARTITION BY dayofweek(jour) ORDER BY jour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
