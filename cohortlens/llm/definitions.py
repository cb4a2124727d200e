"""Reference DuckDB SQL for the reports, written for clarity rather than speed. Tests validate the job against it."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
               AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS left_id, b.doc_id AS right_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT left_id, right_id
    FROM shared JOIN sizes a ON a.doc_id = left_id JOIN sizes b ON b.doc_id = right_id
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, right_id FROM reached JOIN links ON other_id = left_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, list_filter([
        if(len(words) < 200, 'A', NULL),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', NULL),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM worded
),
kinds AS (
    SELECT part, failed, count(*) AS n,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM judged
    GROUP BY ALL
),
orders (letters) AS (
    SELECT []::VARCHAR[]
    UNION ALL
    SELECT list_append(letters, letter)
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS filters (letter)
    WHERE NOT list_contains(letters, letter)
),
played AS (
    SELECT *, array_to_string(letters, '') AS filter_order, letters[step] AS letter,
           list_contains(failed, letters[step]) AS fails, list_has_any(failed, letters[:step - 1]) AS gone
    FROM kinds, orders, unnest([1, 2, 3, 4, 5]) AS steps (step)
    WHERE len(letters) = 5
),
counted AS (
    SELECT part, filter_order, step, letter,
           sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = [letter], n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone, good, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone, toxic, 0))::BIGINT AS toxic_lost
    FROM played
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
