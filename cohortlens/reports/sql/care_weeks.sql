-- Each asthma patient's latest plan record and review as of the week's Sunday.
WITH latest AS (
    SELECT year_week, practice_id, patient_id,
        max(indicator_date) FILTER (category IN ('AsthmaManagementPlan', 'AsthmaManagementNoPlan')) AS last_plan_date,
        max(indicator_date) FILTER (category = 'AsthmaManagementPlan') AS last_given,
        max(indicator_date) FILTER (category = 'AsthmaReview') AS last_review_date
    FROM visible_indicators
    WHERE indicator_date <= week_end
    GROUP BY ALL
)
SELECT year_week, practice_id, patient_id, last_plan_date,
    coalesce(last_given = last_plan_date, false) AS plan_given,
    last_plan_date IS DISTINCT FROM last_given AS plan_declined,
    last_review_date, coalesce(last_review_date >= week_end - INTERVAL 12 MONTH, false) AS reviewed
FROM asthma_weeks JOIN reporting_weeks USING (year_week) LEFT JOIN latest USING (year_week, practice_id, patient_id)
