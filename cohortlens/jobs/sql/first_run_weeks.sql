-- The practice-week table as the run in week 202026 left it.
SELECT * EXCLUDE (added_in_run) FROM refresh_missing_weeks WHERE added_in_run = 1
