WITH flagged AS (
    SELECT mois,
           list_contains(coalesce(pieces, []), 'python') AS is_python,
           list_has_any(coalesce(pieces, []), [
               'machine-learning', 'deep-learning', 'neural-network',
               'nlp', 'computer-vision', 'large-language-model']) AS is_ai
    FROM questions
    WHERE annee >= 2017
)
SELECT mois,
       count(*) AS nombre_questions,
       count(*) FILTER (is_python) AS python_count,
       count(*) FILTER (is_ai) AS ai_count,
       count(*) FILTER (is_python AND is_ai) AS both_count,
       python_count / nombre_questions AS python_share,
       count(*) FILTER (is_python AND NOT is_ai) / nullif(count(*) FILTER (NOT is_ai), 0)
           AS python_share_without_ai
FROM flagged
GROUP BY mois
