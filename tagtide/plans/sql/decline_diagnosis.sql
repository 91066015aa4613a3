WITH totals AS (
    SELECT langage,
           (SELECT count(*) FROM mentions m WHERE m.langage = t.langage AND annee = 2021)
               AS questions_before,
           (SELECT count(*) FROM mentions m WHERE m.langage = t.langage AND annee = 2024)
               AS questions_after,
           (SELECT coalesce(sum(nb_push), 0)::BIGINT FROM push_activity p
            WHERE lower(p.langage) = t.langage AND year(mois) = 2021) AS pushes_before,
           (SELECT coalesce(sum(nb_push), 0)::BIGINT FROM push_activity p
            WHERE lower(p.langage) = t.langage AND year(mois) = 2024) AS pushes_after
    FROM tracked_languages t
)
SELECT *,
       CASE WHEN 0 IN (questions_before, pushes_before) THEN 'no_baseline'
            WHEN questions_after >= questions_before THEN 'holding'
            WHEN pushes_after < pushes_before THEN 'real_decline'
            ELSE 'less_need_to_ask'
       END AS verdict
FROM totals
