-- The practice-week table as if the practices that have left had never belonged to the network.
-- swap: registrations = member_registrations
SELECT * FROM build_practice_weeks
