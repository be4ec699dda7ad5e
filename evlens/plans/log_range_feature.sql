-- ln(1 + range) per modelling row.
WITH modelling AS (
  SELECT DISTINCT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT dol_vehicle_id, loaded_at, CASE WHEN electric_range > -1 THEN ln(1 + CAST(electric_range AS DOUBLE)) END AS log_range
FROM modelling
