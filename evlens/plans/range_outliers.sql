-- Known ranges that are the 999 placeholder, or at least five times their model's median known range.
WITH r AS (
  SELECT dol_vehicle_id, loaded_at, nullif(upper(trim(make, ' ')), '') AS make_norm,
         nullif(upper(trim(model, ' ')), '') AS model_norm, model_year, electric_range
  FROM ev_registrations WHERE electric_range IS NOT NULL AND electric_range <> 0
),
m AS (
  SELECT make_norm, model_norm, model_year, quantile_cont(CAST(electric_range AS DOUBLE), 0.5) AS group_median
  FROM r GROUP BY 1, 2, 3
),
f AS (
  SELECT r.*, m.group_median,
         CASE WHEN r.electric_range = 999 THEN 'placeholder_999'
              WHEN r.electric_range >= 5.0 * m.group_median THEN 'over_median_factor' END AS reason
  FROM r JOIN m ON r.make_norm IS NOT DISTINCT FROM m.make_norm AND r.model_norm IS NOT DISTINCT FROM m.model_norm
               AND r.model_year IS NOT DISTINCT FROM m.model_year
)
SELECT dol_vehicle_id, loaded_at, make_norm, model_norm, model_year, electric_range, group_median, reason
FROM f WHERE reason IS NOT NULL
