SELECT folder_month,
       strftime(folder_month, '%Y-%m') AS month_label,
       count(DISTINCT file_name) AS file_count,
       count(*) AS row_count,
       count(DISTINCT id) AS question_count,
       count(DISTINCT creation_date::DATE) AS day_count,
       min(creation_date) AS first_created,
       max(creation_date) AS last_created
FROM lake_questions
GROUP BY ALL
