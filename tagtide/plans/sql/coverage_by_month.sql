WITH classified AS (
    SELECT mois, origin,
           CASE WHEN coalesce(tags, '') = '' THEN 'untagged'
                WHEN tags LIKE '{%' THEN 'brace_encoded'
                WHEN tags IN (SELECT tags FROM mentions) THEN 'tracked'
                ELSE 'untracked'
           END AS kind
    FROM questions
)
SELECT mois, origin,
       count(*) AS nombre_questions,
       count(*) FILTER (kind = 'untagged') AS untagged,
       count(*) FILTER (kind = 'brace_encoded') AS brace_encoded,
       count(*) FILTER (kind = 'tracked') AS tracked,
       count(*) FILTER (kind = 'untracked') AS untracked,
       tracked / nombre_questions AS tracked_share
FROM classified
GROUP BY mois, origin
