-- The first ten rows ordered by vehicle id, then load time.
SELECT * FROM ev_registrations
ORDER BY dol_vehicle_id, loaded_at
LIMIT 10
