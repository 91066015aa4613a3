WITH gaps AS (
    SELECT langage, jour,
           lead(jour) OVER (PARTITION BY langage ORDER BY jour) AS next_day,
           max(jour) OVER () AS latest
    FROM mentions
)
SELECT langage,
       jour + 1 AS first_day,
       coalesce(next_day - 1, latest) AS last_day,
       (last_day - first_day + 1)::INT AS silent_days,
       next_day IS NOT NULL AS came_back
FROM gaps
WHERE silent_days >= 30
