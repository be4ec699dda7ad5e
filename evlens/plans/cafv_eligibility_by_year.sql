-- Current vehicles per (model year, eligibility label) and those whose range is unknown.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
)
SELECT model_year, cafv_eligibility, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE electric_range IS NULL OR electric_range = 0) AS BIGINT) AS n_range_unknown
FROM cur GROUP BY 1, 2
