SELECT *,
       (sum(accepted) OVER (PARTITION BY run_id, langage ORDER BY page_id))::BIGINT
           AS language_total,
       (sum(accepted) OVER (PARTITION BY run_id ORDER BY page_id))::BIGINT AS run_total
FROM (
    SELECT page_id, run_id, langage,
           count(*) FILTER (is_valid) AS accepted,
           count(*) FILTER (NOT is_valid) AS ignored
    FROM backfill_pages LEFT JOIN backfill_items USING (page_id, run_id, langage)
    GROUP BY ALL
)
