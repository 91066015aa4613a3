WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM questions),
naming AS (
    SELECT DISTINCT row_no, mois, langage
    FROM (SELECT *, unnest(pieces) AS langage FROM numbered)
    WHERE langage IN (SELECT langage FROM tracked_languages)
),
implying AS (
    SELECT DISTINCT row_no, mois, langage
    FROM (SELECT *, unnest(tag_list) AS tag_name FROM numbered) JOIN traced_tags USING (tag_name)
    WHERE langage IS NOT NULL AND row_no NOT IN (SELECT row_no FROM naming)
)
SELECT mois, langage,
       count(*) FILTER (is_named) AS named,
       count(*) FILTER (NOT is_named) AS credited,
       credited / count(*) AS credited_share
FROM (SELECT *, true AS is_named FROM naming UNION ALL SELECT *, false FROM implying)
GROUP BY mois, langage
