WITH checked AS (
    SELECT 'public_questions' AS table_name, * FROM public_questions
    UNION ALL BY NAME
    SELECT 'stored_questions' AS table_name, * FROM stored_questions
    UNION ALL BY NAME
    SELECT 'lake_questions' AS table_name, * FROM lake_questions
),
totals AS (
    SELECT table_name,
           count(id) AS row_count,
           count(id) - count(DISTINCT id) AS repeated_id,
           count(id) FILTER (creation_date IS NULL) AS missing_date,
           count(id) FILTER (year(creation_date) < 2008) AS early_date,
           count(id) FILTER (regexp_full_match(coalesce(title, ''), ' *')) AS blank_title,
           count(id) FILTER (coalesce(tags, '') = '') AS no_tags,
           count(id) FILTER (tags LIKE '{%') AS brace_tags,
           count(id) FILTER (list_unique(regexp_extract_all(tags, '[^|]+'))
               < len(regexp_extract_all(tags, '[^|]+'))) AS repeated_tag,
           count(id) FILTER (score IS NULL OR answer_count IS NULL) AS missing_counts
    FROM unnest(['public_questions', 'stored_questions', 'lake_questions']) AS t (table_name)
    LEFT JOIN checked USING (table_name)
    GROUP BY ALL
)
SELECT table_name, check_name, failing, row_count
FROM totals UNPIVOT (failing FOR check_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
