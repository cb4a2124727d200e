-- Events that the patient register does not bear out.
WITH patients AS (
    SELECT practice_id, patient_id, true AS known, min(birthday) AS birthday FROM registrations GROUP BY ALL
), judged AS (
    SELECT e.*, known, birthday,
        (strftime(event_date, '%Y%m%d')::BIGINT - strftime(birthday, '%Y%m%d')::BIGINT) // 10000 AS true_age,
        EXISTS (
            SELECT 1 FROM registrations r
            WHERE r.practice_id = e.practice_id AND r.patient_id = e.patient_id
                AND e.event_date BETWEEN r.start_date AND coalesce(r.end_date, e.event_date)
        ) AS covered
    FROM clinical_events e LEFT JOIN patients USING (practice_id, patient_id)
    WHERE event_date IS NOT NULL
)
SELECT practice_id, count(*) AS events,
    count(*) FILTER (known IS NULL) AS unknown_patient,
    count(*) FILTER (known AND NOT covered) AS outside_registration,
    count(age) FILTER (event_date < birthday OR age <> true_age) AS age_mismatch
FROM judged
GROUP BY ALL
