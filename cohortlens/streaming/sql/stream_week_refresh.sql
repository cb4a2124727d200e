-- Streamed usage ends in the same table as one batch build.
SELECT * FROM build_practice_weeks
