-- Moves between consecutive distinct rows of a vehicle (by load time) whose county differs.
WITH d AS (SELECT DISTINCT dol_vehicle_id, loaded_at, county FROM ev_registrations),
s AS (
  SELECT dol_vehicle_id, county,
         lag(county) OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at, county NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at, county NULLS FIRST) AS rn
  FROM d
)
SELECT prev AS from_county, county AS to_county, CAST(count(*) AS BIGINT) AS n_moves,
       CAST(count(DISTINCT dol_vehicle_id) AS BIGINT) AS n_vehicles
FROM s WHERE rn > 1 AND prev IS DISTINCT FROM county
GROUP BY 1, 2
