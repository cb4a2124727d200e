-- What is published after the later run, on the revised standard population.
-- swap: week_cutoffs = two_run_cutoffs
-- swap: population_weights = revised_population_weights
SELECT 2 AS edition, * FROM published_figures
