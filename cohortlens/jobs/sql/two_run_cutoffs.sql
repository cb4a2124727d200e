-- Weeks up to 202026 were built at its end; later ones see everything.
SELECT year_week, CASE WHEN year_week <= 202026 THEN DATE '2020-06-28' ELSE DATE '9999-12-31' END AS cutoff
FROM reporting_weeks
