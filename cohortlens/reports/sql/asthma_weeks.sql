-- The panel's patients with an asthma episode that touches the week.
SELECT year_week, practice_id, patient_id, min(start_date) AS onset_date, onset_date >= lead_in_start AS incident
FROM registered_panel
JOIN reporting_weeks USING (year_week)
JOIN episodes USING (practice_id, patient_id)
WHERE lower(rtrim(risk_group, ' ')) = 'asthma' AND start_date <= week_end AND end_date >= week_start
GROUP BY year_week, lead_in_start, practice_id, patient_id
