-- Current asthma patients with two or more prednisolone-treated exacerbations in twelve months.
SELECT practice_id, patient_id, count(*) AS courses, max(start_date) AS last_course_date
FROM current_asthma_patients JOIN exacerbation_episodes USING (practice_id, patient_id)
WHERE prednisolone_days > 0 AND start_date BETWEEN week_end - INTERVAL 12 MONTH AND week_end
GROUP BY ALL
HAVING courses >= 2
