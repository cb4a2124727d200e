-- The latest week's asthma patients with an unmet need, in calling order.
SELECT practice_id, patient_id, NOT f.reviewed AS needs_review, NOT f.plan_given AS needs_plan,
    age >= 65 AND NOT vaccinated AS needs_vaccine, exacerbation_class, last_review_date,
    row_number() OVER (
        PARTITION BY practice_id
        ORDER BY list_position(
            ['EmergencyDeptAttendance', 'HospitalAdmission', 'Prednisolone', 'AsthmaAttack', 'None'], exacerbation_class
        ), last_review_date NULLS FIRST, patient_id
    ) AS call_order
FROM patient_week_features f JOIN care_weeks USING (year_week, practice_id, patient_id)
WHERE year_week = (SELECT max(year_week) FROM reporting_weeks) AND (needs_review OR needs_plan OR needs_vaccine)
