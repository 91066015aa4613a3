-- Views over the input tables that the jobs' SQL statements share.
WITH history AS (
    SELECT * FROM public_questions WHERE creation_date >= TIMESTAMP '2008-01-01'
),
questions AS (
    SELECT *,
           creation_date::DATE AS jour,
           date_trunc('month', creation_date)::DATE AS mois,
           year(creation_date)::INT AS annee,
           string_split(tags, '|') AS pieces,
           string_split(
               if(tags LIKE '{%}', replace(replace(tags[2:-2], '"', ''), ',', '|'), tags), '|'
           ) AS decoded_pieces,
           CASE WHEN tags IS NULL OR starts_with(tags, '{') THEN []
                ELSE list_distinct([piece FOR piece IN string_split(tags, '|') IF piece <> ''])
           END AS tag_list
    FROM (
        SELECT id, title, creation_date, tags, score, answer_count, 'history' AS origin FROM history
        UNION ALL BY NAME
        SELECT * EXCLUDE (question_day), 'lake' AS origin FROM lake_questions
    )
),
tag_pieces AS (SELECT *, unnest(pieces) AS langage FROM questions),
mentions AS (SELECT * FROM tag_pieces WHERE langage IN (SELECT langage FROM tracked_languages)),
monthly_mentions AS (SELECT mois, langage, count(*) AS nombre_questions FROM mentions GROUP BY ALL),
focus_languages AS (
    SELECT unnest(['python', 'javascript', 'java', 'c#', 'r', 'scala', 'rust']) AS langage
),
focus_mentions AS (
    SELECT * FROM tag_pieces JOIN focus_languages USING (langage) WHERE annee >= 2020
),
history_languages AS (
    SELECT *, year(creation_date)::INT AS annee
    FROM (SELECT *, unnest(list_distinct(string_split(tags, '|'))) AS langage FROM history)
    WHERE langage IN (SELECT langage FROM tracked_languages)
),
question_tags AS (SELECT *, unnest(tag_list) AS tag_name FROM questions),
tag_counts AS (SELECT tag_name, count(*) AS nombre_questions FROM question_tags GROUP BY ALL),
tag_links AS (
    SELECT tag_a, tag_b, count(*) AS together,
           a.nombre_questions AS count_a, b.nombre_questions AS count_b
    FROM (SELECT tag_name AS tag_a, unnest(tag_list) AS tag_b FROM question_tags)
    JOIN tag_counts a ON a.tag_name = tag_a
    JOIN tag_counts b ON b.tag_name = tag_b
    WHERE tag_a <> tag_b
    GROUP BY ALL
),
tag_parents AS MATERIALIZED (
    SELECT tag_a AS child, first(tag_b ORDER BY together DESC, tag_b) AS parent_tag
    FROM tag_links
    WHERE tag_a NOT IN (SELECT langage FROM tracked_languages)
      AND (count_b > count_a OR tag_b IN (SELECT langage FROM tracked_languages))
    GROUP BY ALL
),
traced_tags AS (
    WITH RECURSIVE ancestors (tag_name, root_tag, hops) AS (
        SELECT tag_name, tag_name, 0 FROM tag_counts
        UNION ALL
        SELECT tag_name, parent_tag, hops + 1 FROM ancestors JOIN tag_parents ON child = root_tag
    )
    SELECT tag_name, parent_tag, root_tag, hops, langage
    FROM ancestors
    LEFT JOIN tag_parents ON child = tag_name
    LEFT JOIN tracked_languages ON langage = root_tag
    WHERE root_tag NOT IN (SELECT child FROM tag_parents)
),
pushes AS (
    SELECT DISTINCT event_id, repo_name, actor_id,
           created_at::DATE AS jour, date_trunc('month', created_at)::DATE AS mois
    FROM repo_events
    WHERE event_type = 'PushEvent'
),
repo_entries AS (
    SELECT repo_name, entry.lang_name, entry.byte_count
    FROM (SELECT repo_name, unnest(languages) AS entry FROM repo_languages)
    WHERE entry.lang_name IS NOT NULL
),
language_pushes AS (
    SELECT DISTINCT pushes.*, lower(lang_name) AS langage
    FROM pushes JOIN repo_entries USING (repo_name)
),
extended_pushes AS (
    FROM (
        SELECT mois, trim(lower(lang_name), ' ') AS langage, count(DISTINCT event_id) AS nb_push,
               'archive' AS origin
        FROM pushes JOIN repo_entries USING (repo_name)
        GROUP BY ALL
        UNION ALL
        SELECT date_trunc('month', mois)::DATE, trim(lower(langage), ' '), sum(nb_push)::BIGINT,
               'manual'
        FROM (SELECT DISTINCT * FROM push_activity WHERE COLUMNS(*) IS NOT NULL)
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY mois, langage ORDER BY origin = 'manual') = 1
),
-- Pages and messages, with their text as a JSON object if it is one. DuckDB also accepts trailing
-- commas, NaN and Infinity, so these are looked for outside the strings.
landed AS (
    SELECT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
                    regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN body
           END::JSON AS document
    FROM (
        SELECT 'daily' AS origin, * FROM daily_pages
        UNION ALL BY NAME
        SELECT 'backfill' AS origin, * FROM backfill_pages
        UNION ALL BY NAME
        SELECT 'queue' AS origin, *, try(decode(payload)) AS body FROM question_messages
    )
),
api_pages AS (
    SELECT *,
           CASE WHEN json_type(document, '$.items') = 'ARRAY' THEN document -> '$.items[*]' END
               AS items
    FROM landed
    WHERE origin <> 'queue'
),
-- Every list element and message: the JSON type of each field, and its value if the type fits.
typed_items AS (
    SELECT *,
           json_type(item, '$.question_id') AS id_type,
           json_type(item, '$.creation_date') AS date_type,
           json_type(item, '$.title') AS title_type,
           json_type(item, '$.tags') AS tags_type,
           json_type(item, '$.score') AS score_type,
           json_type(item, '$.answer_count') AS answers_type,
           if(id_type LIKE '%BIGINT', try_cast(item ->> 'question_id' AS BIGINT), NULL)
               AS question_id,
           if(date_type LIKE '%BIGINT', try_cast(item ->> 'creation_date' AS BIGINT), NULL)
               AS creation_epoch,
           if(creation_epoch BETWEEN -62135596800 AND 253402300799, creation_epoch, NULL)
               AS valid_epoch,
           make_timestamp(valid_epoch * 1000000) AS creation_date,
           if(title_type = 'VARCHAR', item ->> 'title', NULL) AS title,
           if(tags_type = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(item, '$.tags[*]')),
              item ->> '$.tags[*]', NULL) AS tag_list,
           if(tag_list = [], '', array_to_string(tag_list, '|')) AS tags,
           if(score_type LIKE '%BIGINT', try_cast(item ->> 'score' AS INT), NULL) AS score,
           if(answers_type LIKE '%BIGINT', try_cast(item ->> 'answer_count' AS INT), NULL)
               AS answer_count
    FROM (
        SELECT * EXCLUDE (body, document, items),
               unnest(items) AS item, generate_subscripts(items, 1) AS item_no
        FROM api_pages
        UNION ALL BY NAME
        SELECT * EXCLUDE (body, document), document AS item FROM landed WHERE origin = 'queue'
    )
),
judged_items AS (
    SELECT *,
           CASE WHEN id_type IS NULL THEN 'question_id'
                WHEN date_type IS NULL THEN 'creation_date'
                WHEN title_type IS NULL THEN 'title'
                WHEN tags_type IS NULL THEN 'tags'
                WHEN score_type IS NULL THEN 'score'
                WHEN answers_type IS NULL THEN 'answer_count'
           END AS missing_key,
           CASE WHEN question_id IS NULL THEN 'question_id'
                WHEN creation_date IS NULL THEN 'creation_date'
                WHEN title IS NULL AND title_type <> 'NULL' THEN 'title'
                WHEN tags IS NULL AND tags_type <> 'NULL' THEN 'tags'
                WHEN score IS NULL AND score_type <> 'NULL' THEN 'score'
                WHEN answer_count IS NULL AND answers_type <> 'NULL' THEN 'answer_count'
           END AS bad_value,
           missing_key IS NULL AND bad_value IS NULL AS is_valid
    FROM typed_items
),
messages AS (SELECT * FROM judged_items WHERE origin = 'queue'),
message_tags AS (
    SELECT question_id, creation_date, unnest(tag_list) AS tag_name
    FROM messages
    WHERE question_id IS NOT NULL AND creation_date IS NOT NULL
),
daily_items AS (SELECT * FROM judged_items WHERE origin = 'daily'),
backfill_items AS (
    SELECT * REPLACE (
        bad_value IS NULL AND tags_type IS DISTINCT FROM 'NULL' AS is_valid,
        if(tags_type IS NULL, '', tags) AS tags,
        if(score_type IS NULL, 0, score) AS score,
        if(answers_type IS NULL, 0, answer_count) AS answer_count
    )
    FROM judged_items
    WHERE origin = 'backfill' AND http_status = 200
)
