SELECT release_id, langage, release_date,
       count(*) FILTER (jour - release_date BETWEEN -90 AND -1) AS count_before,
       count(*) FILTER (jour - release_date BETWEEN 0 AND 89) AS count_after,
       count_after / nullif(count_before, 0) - 1 AS relative_change
FROM (FROM ai_releases, focus_languages WHERE release_date IS NOT NULL)
LEFT JOIN focus_mentions USING (langage)
GROUP BY release_id, langage, release_date
