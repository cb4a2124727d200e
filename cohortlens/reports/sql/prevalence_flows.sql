-- Asthma patients gained and lost since the week before, by whether they were registered in both weeks.
WITH weeks AS (
    SELECT year_week, lag(year_week) OVER (ORDER BY year_week) AS week_before FROM reporting_weeks
), states AS (
    SELECT year_week, practice_id, patient_id, onset_date IS NOT NULL AS prevalent
    FROM registered_panel LEFT JOIN asthma_weeks USING (year_week, practice_id, patient_id)
), earlier AS (
    SELECT w.year_week, practice_id, patient_id, prevalent AS was_prevalent
    FROM weeks w JOIN states s ON s.year_week = w.week_before
)
SELECT year_week, practice_id,
    count(*) FILTER (prevalent AND was_prevalent IS NULL) AS joined,
    count(*) FILTER (prevalent AND NOT was_prevalent) AS diagnosed,
    count(*) FILTER (was_prevalent AND NOT prevalent) AS resolved,
    count(*) FILTER (was_prevalent AND prevalent IS NULL) AS left_practice,
    joined + diagnosed - resolved - left_practice AS net_change
FROM states FULL JOIN earlier USING (year_week, practice_id, patient_id)
WHERE year_week > 201901
GROUP BY year_week, practice_id
HAVING joined + diagnosed + resolved + left_practice > 0
