-- Bulk sources by name, then the differential with the latest week.
SELECT data_source, kind,
    row_number() OVER (ORDER BY kind = 'Differential', lower(data_source), data_source)::INTEGER AS load_rank,
    CASE WHEN kind = 'Differential' THEN (SELECT max(year_week) FROM reporting_weeks) ELSE load_week END AS load_week
FROM data_sources
