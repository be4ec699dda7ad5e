-- Per normalised make: current vehicles, distinct models, battery-electric share, mean range and price.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
)
SELECT upper(trim(make, ' ')) AS make_norm, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(DISTINCT upper(trim(model, ' '))) AS BIGINT) AS n_models,
       avg(CASE WHEN ev_type = 'Battery Electric Vehicle (BEV)' THEN 1.0 ELSE 0.0 END) AS bev_share,
       avg(CAST(nullif(electric_range, 0) AS DOUBLE)) AS mean_range,
       avg(CAST(nullif(base_msrp, 0) AS DOUBLE)) AS mean_msrp
FROM cur WHERE make IS NOT NULL AND trim(make, ' ') <> '' GROUP BY 1
