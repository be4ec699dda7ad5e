-- The location split at every comma; parts 1-3, untrimmed, NULL when absent.
SELECT dol_vehicle_id, loaded_at, vehicle_location,
       string_split(vehicle_location, ',')[1] AS loc_city,
       string_split(vehicle_location, ',')[2] AS loc_state,
       string_split(vehicle_location, ',')[3] AS loc_country
FROM ev_registrations
