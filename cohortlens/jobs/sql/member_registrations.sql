-- The spells at the practices that have not left the network.
SELECT * FROM main.registrations ANTI JOIN departed_practices USING (practice_id)
