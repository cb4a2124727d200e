-- The UTC end times of the usage script's runs.
SELECT make_timestamp(epoch_us(run.end_time)) AS end_time
FROM (SELECT unnest(process_runs) AS run FROM data_sources)
WHERE lower(rtrim(run.script, ' ')) = 'practiceusage' AND run.end_time IS NOT NULL
