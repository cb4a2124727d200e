-- The patients with one spell that covers a week and its lead-in.
WITH chosen AS (
    SELECT year_week, practice_id, patient_id, sex,
        ((strftime(week_end, '%Y%m%d')::BIGINT - strftime(birthday, '%Y%m%d')::BIGINT) // 10000)::INTEGER AS age
    FROM believed_spells
)
SELECT *, CASE WHEN age < 5 THEN '00to04' WHEN age < 16 THEN '05to15' WHEN age < 65 THEN '16to64' ELSE '65Plus' END
    AS age_band
FROM chosen
