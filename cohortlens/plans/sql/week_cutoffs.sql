-- The last delivery date that each week's figures may use. Normally there is no limit.
SELECT year_week, DATE '9999-12-31' AS cutoff FROM reporting_weeks
