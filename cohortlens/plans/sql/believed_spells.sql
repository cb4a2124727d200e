-- For each week and patient, the one spell to believe among those that cover the week and its lead-in.
SELECT year_week, week_end, practice_id, patient_id, upper(rtrim(r.sex, ' ')) AS sex, birthday
FROM registrations r
JOIN reporting_weeks
    ON start_date <= lead_in_start AND coalesce(end_date, DATE '9999-12-31') >= week_end AND birthday <= week_end
QUALIFY row_number() OVER (
    PARTITION BY year_week, practice_id, patient_id ORDER BY start_date DESC, birthday, upper(rtrim(r.sex, ' '))
) = 1
