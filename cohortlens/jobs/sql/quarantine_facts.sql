-- All delivered rows by outcome.
SELECT table_name, data_source, practice_id, outcome, count(*) AS row_count FROM fact_outcomes GROUP BY ALL
