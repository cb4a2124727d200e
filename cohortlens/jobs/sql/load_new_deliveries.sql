-- The indicators after a load in week 202026 and a later one that sees everything.
WITH offers AS (
    SELECT c.*, load_rank, kind, load_week, 2 AS added_in_run
    FROM tagged_facts c JOIN load_order USING (data_source)
    UNION ALL
    SELECT c.*, load_rank, kind, load_week, 1
    FROM tagged_facts c JOIN load_order USING (data_source)
    WHERE CASE WHEN kind = 'Differential' THEN extract_date <= DATE '2020-06-28' ELSE load_week <= 202026 END
)
SELECT practice_id, patient_id, indicator_date, category, age,
    CASE WHEN route = 'concept' THEN 'C' ELSE 'D' END AS category_type, kind, load_week, added_in_run
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY practice_id, patient_id, indicator_date, category
    ORDER BY added_in_run, load_rank, route = 'product', age
) = 1
