-- Tagged events and prescriptions together.
SELECT * FROM tagged_events UNION ALL SELECT * FROM tagged_prescriptions
