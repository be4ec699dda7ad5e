-- Current vehicles with unknown values filled from vehicles of the same VIN prefix.
WITH cur AS (
    SELECT dol_vehicle_id, vin_prefix, CASE WHEN trim(make, ' ') <> '' THEN make END AS make, model_year,
           nullif(electric_range, 0) AS electric_range, nullif(base_msrp, 0) AS base_msrp
    FROM ev_registrations QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
), makes AS (
    SELECT vin_prefix, upper(trim(make, ' ')) AS v FROM cur WHERE make IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY vin_prefix ORDER BY count(*) DESC, v) = 1
), years AS (
    SELECT vin_prefix, model_year AS v FROM cur WHERE model_year IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY vin_prefix ORDER BY count(*) DESC, v) = 1
), ranges AS (
    SELECT vin_prefix, list_sort(list(electric_range))[(count(*) + 1) // 2] AS v FROM cur WHERE electric_range IS NOT NULL GROUP BY 1
), prices AS (
    SELECT vin_prefix, list_sort(list(base_msrp))[(count(*) + 1) // 2] AS v FROM cur WHERE base_msrp IS NOT NULL GROUP BY 1
)
SELECT c.dol_vehicle_id, c.vin_prefix, coalesce(c.make, m.v) AS make, coalesce(c.model_year, y.v) AS model_year,
       coalesce(c.electric_range, r.v) AS electric_range, coalesce(c.base_msrp, p.v) AS base_msrp,
       list_filter([
           CASE WHEN c.make IS NULL AND m.v IS NOT NULL THEN 'make' END,
           CASE WHEN c.model_year IS NULL AND y.v IS NOT NULL THEN 'model_year' END,
           CASE WHEN c.electric_range IS NULL AND r.v IS NOT NULL THEN 'electric_range' END,
           CASE WHEN c.base_msrp IS NULL AND p.v IS NOT NULL THEN 'base_msrp' END
       ], lambda x: x IS NOT NULL) AS filled
FROM cur c LEFT JOIN makes m USING (vin_prefix) LEFT JOIN years y USING (vin_prefix)
LEFT JOIN ranges r USING (vin_prefix) LEFT JOIN prices p USING (vin_prefix)
