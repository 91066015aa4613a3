SELECT origin, page_id, run_id, langage, page_no, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'blank_body'
            WHEN document IS NULL THEN 'not_json'
            ELSE 'no_items'
       END AS reason
FROM api_pages
WHERE http_status <> 200 OR items IS NULL
