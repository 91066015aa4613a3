WITH table_rows (model_name, dated, counted) AS (
    SELECT 'all_questions_table', jour, 1 FROM questions
    UNION ALL
    SELECT 'language_by_month', mois, nombre_questions FROM monthly_mentions
    UNION ALL
    SELECT 'focus_language_by_day', jour, count(*) FROM focus_mentions GROUP BY jour, langage
    UNION ALL
    SELECT 'python_by_day', jour, count(*)
    FROM tag_pieces WHERE langage = 'python' AND annee >= 2017 GROUP BY jour
    UNION ALL
    SELECT 'volume_by_day', jour, count(*) FROM questions WHERE annee >= 2017 GROUP BY jour
    UNION ALL
    SELECT 'questions_vs_pushes', coalesce(m.mois, p.mois), nombre_questions
    FROM monthly_mentions m
    FULL JOIN push_activity p ON m.mois = p.mois AND lower(m.langage) = lower(p.langage)
)
SELECT model_name,
       count(table_rows.model_name) AS row_count,
       coalesce(sum(counted), 0)::BIGINT AS question_total,
       min(dated) AS first_date,
       max(dated) AS last_date
FROM unnest(['all_questions_table', 'language_by_month', 'focus_language_by_day', 'python_by_day',
             'volume_by_day', 'questions_vs_pushes']) AS models (model_name)
LEFT JOIN table_rows USING (model_name)
GROUP BY ALL
