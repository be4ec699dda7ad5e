-- One row per (row, broken rule).
SELECT dol_vehicle_id, loaded_at, 'future_model_year' AS rule FROM ev_registrations
WHERE model_year > year(loaded_at) + 1
UNION ALL
SELECT dol_vehicle_id, loaded_at, 'range_out_of_bounds' FROM ev_registrations
WHERE electric_range < 0 OR electric_range > 600
UNION ALL
SELECT dol_vehicle_id, loaded_at, 'bad_postal_code' FROM ev_registrations
WHERE postal_code IS NOT NULL AND NOT regexp_full_match(postal_code, '[0-9]{5}(-[0-9]{4})?')
UNION ALL
SELECT dol_vehicle_id, loaded_at, 'unknown_ev_type' FROM ev_registrations
WHERE ev_type NOT IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')
UNION ALL
SELECT dol_vehicle_id, loaded_at, 'bad_state' FROM ev_registrations
WHERE NOT regexp_full_match(state, '[A-Z]{2}')
