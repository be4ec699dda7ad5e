-- Per county: current vehicles, battery-electric share, mean known range and price.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
)
SELECT county, CAST(count(DISTINCT dol_vehicle_id) AS BIGINT) AS n_vehicles,
       avg(CASE WHEN ev_type = 'Battery Electric Vehicle (BEV)' THEN 1.0 ELSE 0.0 END) AS bev_share,
       avg(CAST(nullif(electric_range, 0) AS DOUBLE)) AS mean_range,
       CAST(count(nullif(electric_range, 0)) AS BIGINT) AS n_range,
       avg(CAST(nullif(base_msrp, 0) AS DOUBLE)) AS mean_msrp,
       CAST(count(nullif(base_msrp, 0)) AS BIGINT) AS n_msrp
FROM cur WHERE county IS NOT NULL GROUP BY county
