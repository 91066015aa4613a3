WITH repaired AS (
    SELECT id,
           if(tags LIKE '{%}', replace(replace(tags[2:-2], '"', ''), ',', '|'), tags) AS tags,
           CASE WHEN tags IS NULL THEN 'missing' WHEN tags LIKE '{%}' THEN 'brace' ELSE 'pipe' END
               AS tag_form
    FROM stored_questions
)
SELECT *, coalesce(len(regexp_extract_all(tags, '[^|]+')), 0)::INT AS tag_count FROM repaired
