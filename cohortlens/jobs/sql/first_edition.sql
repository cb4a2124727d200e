-- What is published after the run in week 202026.
-- swap: build_practice_weeks = first_run_weeks
SELECT 1 AS edition, * FROM published_figures
