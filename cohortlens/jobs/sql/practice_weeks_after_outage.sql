-- The practice-week table as built during a feed outage.
-- swap: week_cutoffs = outage_cutoffs
SELECT * FROM build_practice_weeks
