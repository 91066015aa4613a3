WITH progress AS (
    SELECT langage, crawl_order, count(page_id) AS pages, max(page_id) AS last_page_id
    FROM tracked_languages LEFT JOIN backfill_pages USING (langage)
    GROUP BY ALL
),
states AS (
    SELECT progress.*,
           CASE WHEN progress.langage IN (FROM backfill_checkpoint) THEN 'skipped'
                WHEN progress.pages = 0 THEN 'not_started'
                WHEN http_status <> 200 OR items IS NULL THEN 'bad_page'
                WHEN len(items) = 0 OR (document -> 'has_more')::VARCHAR IS DISTINCT FROM 'true'
                    THEN 'complete'
                WHEN json_type(document, '$.quota_remaining') LIKE '%BIGINT'
                    AND try_cast(document ->> 'quota_remaining' AS INT) < 10 THEN 'quota_stop'
                ELSE 'interrupted'
           END AS crawl_state
    FROM progress LEFT JOIN api_pages ON origin = 'backfill' AND page_id = last_page_id
)
SELECT *,
       crawl_state IN ('skipped', 'complete') AS in_checkpoint,
       if(in_checkpoint, NULL,
          row_number() OVER (ORDER BY in_checkpoint, crawl_order, langage))::INT AS resume_order
FROM states
