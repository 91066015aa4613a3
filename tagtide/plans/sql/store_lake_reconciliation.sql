SELECT id,
       CASE WHEN count(l.id) = 0 THEN 'missing_in_lake'
            WHEN count(s.id) = 0 THEN 'missing_in_store'
            WHEN bool_or((s.title, s.creation_date, s.tags, s.score, s.answer_count)
                IS DISTINCT FROM (l.title, l.creation_date, l.tags, l.score, l.answer_count))
                THEN 'differs'
            WHEN count(l.id) > 1 THEN 'repeated'
       END AS finding,
       count(l.id) AS lake_copies,
       coalesce(min(s.creation_date), min(l.creation_date))::DATE AS jour
FROM (FROM stored_questions WHERE creation_date >= DATE '2022-09-01') s
FULL JOIN lake_questions l USING (id)
GROUP BY id
HAVING finding IS NOT NULL
