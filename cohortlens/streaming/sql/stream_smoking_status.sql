-- Each patient's last settled smoking status.
SELECT practice_id, patient_id, max(d.status_date) AS status_date, count(*) AS recorded_days,
    arg_max(d.smoking_status, d.status_date) AS smoking_status
FROM settled_smoking_days d
GROUP BY ALL
