WITH shares AS (
    SELECT langage, annee, count(*) / sum(count(*)) OVER (PARTITION BY annee) AS year_share
    FROM mentions
    GROUP BY langage, annee
),
peaks AS (
    SELECT langage,
           first(annee ORDER BY year_share DESC, annee) AS peak_year,
           max(year_share) AS peak_share
    FROM shares
    GROUP BY ALL
),
years AS (
    SELECT unnest(generate_series(min(annee) - 1, max(annee) + 1))::INT AS annee,
           max(annee) AS latest
    FROM mentions
)
-- The run around the peak ends at the nearest weak year on each side.
SELECT langage, peak_year, peak_share,
       max(annee) FILTER (annee < peak_year) + 1 AS from_year,
       min(annee) FILTER (annee > peak_year) - 1 AS to_year,
       CASE latest WHEN peak_year THEN 'rising' WHEN to_year THEN 'holding' ELSE 'faded' END
           AS phase
FROM (FROM peaks, years) LEFT JOIN shares USING (langage, annee)
WHERE coalesce(year_share, 0) * 2 < peak_share
GROUP BY langage, peak_year, peak_share, latest
