-- The delivered records behind each patient's exacerbation class, review and plan, with the weeks that they support.
WITH triggered AS (
    SELECT year_week, practice_id, patient_id, exacerbation_class AS measure, t.indicator_date AS trigger_date
    FROM exacerbation_weeks
    JOIN reporting_weeks USING (year_week)
    JOIN delivered_indicators t USING (practice_id, patient_id)
    WHERE t.category IN ('AsthmaExacerbation', 'Prednisolone') AND t.indicator_date BETWEEN week_start - 28 AND week_end
), support AS (
    SELECT year_week, practice_id, patient_id, measure, indicator_date, category
    FROM triggered
    JOIN (
        VALUES ('AsthmaAttack', 'AsthmaExacerbation', 0), ('Prednisolone', 'Prednisolone', 0),
            ('HospitalAdmission', 'HospitalAdmission', 7), ('EmergencyDeptAttendance', 'SeenInHospitalCasualty', 7)
    ) grounds(measure, category, days) USING (measure)
    JOIN delivered_indicators USING (practice_id, patient_id, category)
    WHERE abs(indicator_date - trigger_date) <= days
    UNION
    SELECT year_week, practice_id, patient_id, 'AsthmaReviewInLast12Months', last_review_date, 'AsthmaReview'
    FROM care_weeks WHERE reviewed
    UNION
    SELECT year_week, practice_id, patient_id, 'AsthmaManagementPlanGiven', last_plan_date, 'AsthmaManagementPlan'
    FROM care_weeks WHERE plan_given
    UNION
    SELECT year_week, practice_id, patient_id, 'NoAsthmaManagementPlan', last_plan_date, 'AsthmaManagementNoPlan'
    FROM care_weeks WHERE plan_declined
), supported AS (
    SELECT practice_id, patient_id, measure, indicator_date, category, count(*) AS weeks, min(year_week) AS first_week,
        max(year_week) AS last_week
    FROM support
    GROUP BY ALL
)
SELECT practice_id, patient_id, measure, indicator_date, data_source, route AS code_list, code, count(*) AS records,
    min(extract_date) AS first_extract_date, weeks, first_week, last_week
FROM supported JOIN tagged_facts USING (practice_id, patient_id, indicator_date, category)
GROUP BY ALL
