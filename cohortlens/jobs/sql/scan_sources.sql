-- Each catalogued source with its practices and their rows.
SELECT s.*,
    (SELECT count(DISTINCT practice_id) FROM practice_usage u WHERE u.data_source = s.data_source) AS practices,
    (
        SELECT count(*) FROM clinical_events e SEMI JOIN practice_usage USING (data_source, practice_id)
        WHERE e.data_source = s.data_source
    ) AS event_rows,
    (
        SELECT count(*) FROM prescriptions p SEMI JOIN practice_usage USING (data_source, practice_id)
        WHERE p.data_source = s.data_source
    ) AS prescription_rows
FROM load_order s
