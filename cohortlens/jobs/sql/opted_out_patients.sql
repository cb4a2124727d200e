-- The patients with an opt-out on the day of their latest choice.
SELECT DISTINCT practice_id, patient_id
FROM opt_outs
QUALIFY opted_out AND choice_date = max(choice_date) OVER (PARTITION BY practice_id, patient_id)
