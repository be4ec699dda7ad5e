-- Current vehicles per model year: all, battery-electric, plug-in hybrid and the battery-electric share.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
)
SELECT model_year, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS BIGINT) AS n_bev,
       CAST(count(*) FILTER (WHERE ev_type = 'Plug-in Hybrid Electric Vehicle (PHEV)') AS BIGINT) AS n_phev,
       CASE WHEN count(*) FILTER (WHERE ev_type IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')) > 0
            THEN count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') /
                 CAST(count(*) FILTER (WHERE ev_type IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')) AS DOUBLE)
       END AS bev_share
FROM cur WHERE model_year IS NOT NULL GROUP BY model_year
