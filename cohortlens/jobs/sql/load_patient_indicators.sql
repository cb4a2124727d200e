-- One indicator per patient, day and category, from the first source and route to offer it.
SELECT practice_id, patient_id, indicator_date, category, age, category_type, kind, load_week
FROM all_candidates JOIN load_order USING (data_source)
QUALIFY row_number() OVER (
    PARTITION BY practice_id, patient_id, indicator_date, category ORDER BY load_rank, route = 'product'
) = 1
