-- The practices that no source has covered in the last 13 reported weeks or since.
SELECT practice_id
FROM real_usage_weeks
GROUP BY practice_id
HAVING max(week_start) <= (SELECT max(week_start) - 7 * 13 FROM reporting_weeks)
