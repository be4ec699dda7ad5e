-- Each vehicle's most recently loaded row with its number of distinct load times.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
versions AS (SELECT dol_vehicle_id, count(DISTINCT loaded_at) AS n_versions FROM ev_registrations GROUP BY 1)
SELECT cur.*, CAST(v.n_versions AS BIGINT) AS n_versions FROM cur JOIN versions v USING (dol_vehicle_id)
