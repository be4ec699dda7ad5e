-- Estimated price of current vehicles with unknown price, from least squares on all modelling rows.
WITH modelling AS (
  SELECT DISTINCT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
),
m AS (
  SELECT count(*) AS n, avg(CAST(electric_range AS DOUBLE)) AS mr, avg(CAST(model_year AS DOUBLE)) AS my,
         avg(CAST(base_msrp AS DOUBLE)) AS mp,
         var_pop(CAST(electric_range AS DOUBLE)) AS vrr, var_pop(CAST(model_year AS DOUBLE)) AS vyy,
         covar_pop(CAST(electric_range AS DOUBLE), CAST(model_year AS DOUBLE)) AS vry,
         covar_pop(CAST(electric_range AS DOUBLE), CAST(base_msrp AS DOUBLE)) AS vrp,
         covar_pop(CAST(model_year AS DOUBLE), CAST(base_msrp AS DOUBLE)) AS vyp
  FROM modelling
),
fit AS (
  SELECT (vrp * vyy - vyp * vry) / (vrr * vyy - vry * vry) AS a,
         (vyp * vrr - vrp * vry) / (vrr * vyy - vry * vry) AS b,
         mp - (vrp * vyy - vyp * vry) / (vrr * vyy - vry * vry) * mr - (vyp * vrr - vrp * vry) / (vrr * vyy - vry * vry) * my AS c
  FROM m WHERE n >= 3 AND vrr * vyy - vry * vry > 1e-10 * vrr * vyy
),
cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
)
SELECT cur.dol_vehicle_id, cur.electric_range, cur.model_year,
       (SELECT c FROM fit) + (SELECT a FROM fit) * cur.electric_range + (SELECT b FROM fit) * cur.model_year AS estimated_msrp
FROM cur
WHERE (base_msrp IS NULL OR base_msrp = 0) AND electric_range IS NOT NULL AND electric_range <> 0 AND model_year IS NOT NULL
