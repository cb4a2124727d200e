-- Reviews within 28 days of an exacerbation's start.
WITH waits AS (
    SELECT practice_id, exacerbation_class, (
        SELECT min(indicator_date) FROM delivered_indicators i
        WHERE i.practice_id = x.practice_id AND i.patient_id = x.patient_id AND category = 'AsthmaReview'
            AND indicator_date BETWEEN x.start_date AND x.start_date + 28
    ) - start_date AS wait
    FROM exacerbation_episodes x
    WHERE start_date + 28 <= (SELECT max(week_end) FROM reporting_weeks)
)
SELECT practice_id, exacerbation_class, count(*) AS exacerbations, count(wait) AS followed_up,
    count(wait) / count(*) AS follow_up_rate, median(wait::DOUBLE) AS median_wait_days
FROM waits
GROUP BY ALL
