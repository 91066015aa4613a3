WITH asked AS (
    SELECT mois,
           bool_or(list_has_any(decoded_pieces, (SELECT list(langage) FROM tracked_languages)))
               IS TRUE AS has_language,
           min(jour) BETWEEN
               (SELECT greatest(max(creation_date::DATE) + 1, DATE '2022-09-01') FROM history)
               AND DATE '2026-06-16' AS in_gap
    FROM questions
    GROUP BY mois, id
),
usual AS (
    SELECT count(*) / nullif(count(*) FILTER (has_language), 0) AS factor
    FROM asked
    WHERE mois BETWEEN DATE '2021-09-01' AND DATE '2022-08-01'
)
SELECT mois, count(*) AS collected, count(*) FILTER (has_language) AS with_language,
       bool_or(in_gap) AS is_backfilled,
       collected + greatest(
           count(*) FILTER (in_gap AND has_language) * (FROM usual) - count(*) FILTER (in_gap), 0
       )::DOUBLE AS estimated_total
FROM asked
GROUP BY mois
