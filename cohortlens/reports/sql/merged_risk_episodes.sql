-- Continuous periods on each register. A period opens on a covered day whose eve is not covered.
WITH valid AS (
    SELECT practice_id, patient_id, lower(rtrim(risk_group, ' ')) AS risk_group, start_date, end_date
    FROM episodes
    WHERE start_date <= end_date
), openings AS (
    SELECT DISTINCT practice_id, patient_id, risk_group, start_date, start_date AS opened
    FROM valid v
    WHERE NOT EXISTS (
        SELECT 1 FROM valid o
        WHERE o.practice_id = v.practice_id AND o.patient_id = v.patient_id AND o.risk_group = v.risk_group
            AND v.start_date - 1 BETWEEN o.start_date AND o.end_date
    )
)
SELECT practice_id, patient_id, risk_group, opened AS start_date,
    nullif(max(end_date), DATE '9999-12-31') AS end_date, count(*) AS source_rows
FROM valid ASOF JOIN openings USING (practice_id, patient_id, risk_group, start_date)
GROUP BY practice_id, patient_id, risk_group, opened
