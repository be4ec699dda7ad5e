-- Base and engineered feature lists and the label per modelling row.
WITH modelling AS (
  SELECT DISTINCT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT dol_vehicle_id, loaded_at,
       [CAST(electric_range AS DOUBLE), CAST(model_year AS DOUBLE)] AS features,
       [CAST(model_year AS DOUBLE) * CAST(electric_range AS DOUBLE), CAST(model_year AS DOUBLE),
        CAST(model_year AS DOUBLE) * CAST(model_year AS DOUBLE), CAST(month(registered_at) AS DOUBLE)] AS engineered,
       CAST(base_msrp AS DOUBLE) AS label
FROM modelling
