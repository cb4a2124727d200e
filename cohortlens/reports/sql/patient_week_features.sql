-- One wide row per registered patient and week.
SELECT p.*, a.incident IS NOT NULL AS prevalent, coalesce(a.incident, false) AS incident,
    coalesce(x.exacerbation_class, 'None') AS exacerbation_class,
    coalesce(c.plan_given, false) AS plan_given, coalesce(c.plan_declined, false) AS plan_declined,
    coalesce(c.reviewed, false) AS reviewed, i.relievers, i.preventers,
    coalesce(s.smoking_status, 'Unknown') AS smoking_status,
    EXISTS (
        SELECT 1 FROM vaccinations v
        WHERE v.practice_id = p.practice_id AND v.patient_id = p.patient_id AND v.vaccination_date <= w.week_end
    ) AS vaccinated
FROM registered_panel p
JOIN reporting_weeks w USING (year_week)
LEFT JOIN asthma_weeks a USING (year_week, practice_id, patient_id)
LEFT JOIN exacerbation_weeks x USING (year_week, practice_id, patient_id)
LEFT JOIN care_weeks c USING (year_week, practice_id, patient_id)
LEFT JOIN inhaler_ratio_weeks i USING (year_week, practice_id, patient_id)
LEFT JOIN smoking_history s ON s.practice_id = p.practice_id AND s.patient_id = p.patient_id
    AND w.lead_in_start BETWEEN s.valid_from AND coalesce(s.valid_to, DATE '9999-12-31')
