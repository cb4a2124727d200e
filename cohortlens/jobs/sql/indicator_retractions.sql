-- The stored counts that deletions and opt-outs change.
SELECT table_name, year_week, practice_id, item, coalesce(old.value, 0) AS old_value, coalesce(new.value, 0) AS new_value
FROM counts_after_retractions new FULL JOIN stored_counts old USING (table_name, year_week, practice_id, item)
WHERE old_value <> new_value
