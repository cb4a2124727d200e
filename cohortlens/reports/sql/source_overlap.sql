-- The indicators that two sources share, and those on whose age they differ.
WITH held AS (
    SELECT data_source, load_rank, practice_id, patient_id, indicator_date, category,
        first(age ORDER BY route = 'product') AS age
    FROM all_candidates JOIN load_order USING (data_source)
    GROUP BY ALL
)
SELECT category, a.data_source AS first_source, b.data_source AS second_source, count(*) AS shared_keys,
    count(*) FILTER (a.age <> b.age) AS age_conflicts
FROM held a JOIN held b USING (practice_id, patient_id, indicator_date, category)
WHERE a.load_rank < b.load_rank
GROUP BY ALL
