-- The practice-week table as each weekly run would have stored it.
-- swap: week_cutoffs = run_date_cutoffs
SELECT p.*, cutoff AS run_date FROM build_practice_weeks p JOIN week_cutoffs USING (year_week)
