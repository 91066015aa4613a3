WITH memberships AS (
    SELECT DISTINCT id, year_label, language_label
    FROM history_languages,
         unnest([annee::VARCHAR, '*']) AS years (year_label),
         unnest([langage, '*']) AS languages (language_label)
)
SELECT year_label,
       language_label AS langage,
       count(*) AS nombre_questions,
       count(*) FILTER (answer_count > 0) / count(*) AS answered_share,
       count(accepted_answer_id) / count(*) AS accepted_share,
       sum(score) / count(score) AS mean_score,
       coalesce(sum(comment_count), 0)::BIGINT AS comment_total,
       coalesce(sum(favorite_count), 0)::BIGINT AS favorite_total
FROM memberships JOIN history USING (id)
GROUP BY ALL
