-- The practice-week table after a run in week 202026 and a later one.
-- swap: week_cutoffs = two_run_cutoffs
SELECT *, CASE WHEN year_week <= 202026 THEN 1 ELSE 2 END AS added_in_run FROM build_practice_weeks
