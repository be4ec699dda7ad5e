-- Vehicles per county of their most recently loaded row; a NULL county is a group.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
)
SELECT county, CAST(count(*) AS BIGINT) AS n_vehicles FROM cur GROUP BY county
