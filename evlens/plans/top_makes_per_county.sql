-- Per county, the three normalised makes with the most current vehicles.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
m AS (
  SELECT county, upper(trim(make, ' ')) AS make, count(DISTINCT dol_vehicle_id) AS n_vehicles
  FROM cur WHERE county IS NOT NULL AND make IS NOT NULL AND trim(make, ' ') <> ''
  GROUP BY 1, 2
)
SELECT county, CAST(rank AS INTEGER) AS rank, make, CAST(n_vehicles AS BIGINT) AS n_vehicles FROM (
  SELECT *, row_number() OVER (PARTITION BY county ORDER BY n_vehicles DESC, make ASC) AS rank FROM m
) WHERE rank <= 3
