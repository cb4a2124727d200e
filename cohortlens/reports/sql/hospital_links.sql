-- Trigger days with the hospital contacts up to seven days either side.
SELECT t.practice_id, t.patient_id, t.indicator_date AS trigger_date,
    bool_or(t.category = 'AsthmaExacerbation') AS attack, bool_or(t.category = 'Prednisolone') AS prednisolone,
    bool_or(near.category = 'HospitalAdmission') AS admission,
    bool_or(near.category = 'SeenInHospitalCasualty') AS casualty
FROM delivered_indicators t JOIN delivered_indicators near USING (practice_id, patient_id)
WHERE t.category IN ('AsthmaExacerbation', 'Prednisolone') AND abs(near.indicator_date - t.indicator_date) <= 7
GROUP BY ALL
