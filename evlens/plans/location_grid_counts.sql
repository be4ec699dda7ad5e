-- Current vehicles per 0.1-degree cell (south-west corner) of their point location.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
p AS (
  SELECT CAST(regexp_extract(trim(vehicle_location, ' '), '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(trim(vehicle_location, ' '), '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2) AS DOUBLE) AS lat
  FROM cur
  WHERE regexp_full_match(trim(vehicle_location, ' '), '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$')
)
SELECT floor(lon * 10.0) / 10.0 AS cell_lon, floor(lat * 10.0) / 10.0 AS cell_lat, CAST(count(*) AS BIGINT) AS n_vehicles
FROM p GROUP BY 1, 2
