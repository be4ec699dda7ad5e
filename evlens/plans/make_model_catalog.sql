-- Per normalised (make, model) of current vehicles: count, year span, battery-electric count, median range and price.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
r AS (
  SELECT nullif(upper(trim(make, ' ')), '') AS make_norm, nullif(upper(trim(model, ' ')), '') AS model_norm,
         model_year, ev_type, CAST(nullif(electric_range, 0) AS DOUBLE) AS rng, CAST(nullif(base_msrp, 0) AS DOUBLE) AS price
  FROM cur
)
SELECT make_norm, model_norm, CAST(count(*) AS BIGINT) AS n_vehicles, min(model_year) AS first_model_year,
       max(model_year) AS last_model_year,
       CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS BIGINT) AS n_bev,
       quantile_cont(rng, 0.5) AS median_range, quantile_cont(price, 0.5) AS median_msrp
FROM r WHERE make_norm IS NOT NULL AND model_norm IS NOT NULL
GROUP BY 1, 2
