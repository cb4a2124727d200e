-- The stored counts over only the data that remain.
-- swap: clinical_events = remaining_events
-- swap: prescriptions = remaining_prescriptions
-- swap: registrations = sharing_registrations
SELECT * FROM stored_counts
