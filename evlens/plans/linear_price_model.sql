-- Least-squares fit of price on range and year over training rows of the keyed split; test RMSE.
WITH modelling AS (
  SELECT DISTINCT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
),
tagged AS (
  SELECT *, CASE WHEN CAST(concat('0x', substr(md5(concat('42:', CAST(dol_vehicle_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 80
                 THEN 'train' ELSE 'test' END AS split
  FROM modelling
),
m AS (
  SELECT count(*) AS n, avg(CAST(electric_range AS DOUBLE)) AS mr, avg(CAST(model_year AS DOUBLE)) AS my,
         avg(CAST(base_msrp AS DOUBLE)) AS mp,
         var_pop(CAST(electric_range AS DOUBLE)) AS vrr, var_pop(CAST(model_year AS DOUBLE)) AS vyy,
         covar_pop(CAST(electric_range AS DOUBLE), CAST(model_year AS DOUBLE)) AS vry,
         covar_pop(CAST(electric_range AS DOUBLE), CAST(base_msrp AS DOUBLE)) AS vrp,
         covar_pop(CAST(model_year AS DOUBLE), CAST(base_msrp AS DOUBLE)) AS vyp
  FROM tagged WHERE split = 'train'
),
fit AS (
  SELECT n,
         (vrp * vyy - vyp * vry) / (vrr * vyy - vry * vry) AS coef_range,
         (vyp * vrr - vrp * vry) / (vrr * vyy - vry * vry) AS coef_year,
         mp - (vrp * vyy - vyp * vry) / (vrr * vyy - vry * vry) * mr - (vyp * vrr - vrp * vry) / (vrr * vyy - vry * vry) * my AS intercept
  FROM m WHERE n >= 3 AND vrr * vyy - vry * vry > 1e-10 * vrr * vyy
),
pred AS (
  SELECT t.dol_vehicle_id, t.loaded_at, t.ev_type, CAST(t.base_msrp AS DOUBLE) AS base_msrp,
         fit.intercept + fit.coef_range * t.electric_range + fit.coef_year * t.model_year AS prediction
  FROM tagged t, fit WHERE t.split = 'test'
)
SELECT fit.coef_range, fit.coef_year, fit.intercept, CAST(fit.n AS BIGINT) AS n_train,
       CAST((SELECT count(*) FROM tagged WHERE split = 'test') AS BIGINT) AS n_test,
       (SELECT sqrt(avg((base_msrp - prediction) * (base_msrp - prediction))) FROM pred) AS test_rmse
FROM fit
