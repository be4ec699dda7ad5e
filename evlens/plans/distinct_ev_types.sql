-- Distinct vehicle-type labels as stored.
SELECT DISTINCT ev_type FROM ev_registrations
