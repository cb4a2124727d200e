-- Asthma patients' weeks with a trigger in the last 35 days, by most severe class.
WITH flags AS (
    SELECT year_week, practice_id, patient_id,
        bool_or(t.category = 'AsthmaExacerbation') AS attack, bool_or(t.category = 'Prednisolone') AS prednisolone,
        bool_or(near.category = 'HospitalAdmission') AS admission,
        bool_or(near.category = 'SeenInHospitalCasualty') AS casualty
    FROM visible_indicators t JOIN visible_indicators near USING (year_week, practice_id, patient_id)
    WHERE t.category IN ('AsthmaExacerbation', 'Prednisolone')
        AND t.indicator_date BETWEEN t.week_start - 28 AND t.week_end
        AND abs(near.indicator_date - t.indicator_date) <= 7
    GROUP BY ALL
)
SELECT *, CASE
    WHEN casualty THEN 'EmergencyDeptAttendance' WHEN admission THEN 'HospitalAdmission'
    WHEN prednisolone THEN 'Prednisolone' ELSE 'AsthmaAttack'
END AS exacerbation_class
FROM flags
