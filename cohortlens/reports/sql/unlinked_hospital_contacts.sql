-- Asthma patients' hospital contacts without a trigger within seven days.
WITH found AS (
    SELECT i.*, yearweek(indicator_date)::INTEGER AS year_week, EXISTS (
        SELECT 1 FROM hospital_links t
        WHERE t.practice_id = i.practice_id AND t.patient_id = i.patient_id
            AND abs(trigger_date - indicator_date) <= 7
    ) AS linked
    FROM delivered_indicators i
    WHERE category IN ('HospitalAdmission', 'SeenInHospitalCasualty')
)
SELECT practice_id, year_week // 100 AS iso_year, category, count(*) AS contacts,
    count(*) FILTER (NOT linked) AS unlinked, unlinked / contacts AS unlinked_share
FROM found JOIN asthma_weeks USING (year_week, practice_id, patient_id)
GROUP BY practice_id, iso_year, category
