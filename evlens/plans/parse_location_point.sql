-- Longitude and latitude of each vehicle's current location when it reads 'POINT (lon lat)'.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
t AS (SELECT dol_vehicle_id, trim(vehicle_location, ' ') AS loc FROM cur)
SELECT dol_vehicle_id,
       CASE WHEN regexp_full_match(loc, '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$')
            THEN CAST(regexp_extract(loc, '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 1) AS DOUBLE)
       END AS longitude,
       CASE WHEN regexp_full_match(loc, '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$')
            THEN CAST(regexp_extract(loc, '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', 2) AS DOUBLE)
       END AS latitude
FROM t
