-- Each new asthma case with its four nearest undiagnosed patients of the same practice and sex.
WITH cases AS (
    SELECT *
    FROM (SELECT practice_id, patient_id, min(year_week) AS year_week FROM asthma_weeks WHERE incident GROUP BY ALL)
    JOIN believed_spells USING (year_week, practice_id, patient_id)
), undiagnosed AS (
    SELECT s.*
    FROM believed_spells s
    ANTI JOIN episodes e
        ON e.practice_id = s.practice_id AND e.patient_id = s.patient_id
        AND lower(rtrim(risk_group, ' ')) = 'asthma' AND e.start_date <= s.week_end
), pairs AS (
    SELECT c.practice_id, c.patient_id, c.year_week AS index_week, u.patient_id AS control_id,
        abs(u.birthday - c.birthday)::INTEGER AS gap_days
    FROM cases c
    LEFT JOIN undiagnosed u
        ON u.year_week = c.year_week AND u.practice_id = c.practice_id AND u.sex = c.sex
        AND abs(u.birthday - c.birthday) <= 1826
)
SELECT practice_id, patient_id, index_week, count(control_id) OVER (PARTITION BY practice_id, patient_id) AS candidates,
    count(control_id) OVER (PARTITION BY practice_id, patient_id ORDER BY gap_days, control_id)::INTEGER AS match_rank,
    control_id, gap_days
FROM pairs
QUALIFY match_rank <= 4
