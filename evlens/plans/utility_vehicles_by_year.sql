-- Current vehicles per utility (from '||' lists, trimmed, each distinct utility once) and model year, by type.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
lists AS (
  SELECT dol_vehicle_id, model_year, ev_type,
         list_distinct(list_filter(list_transform(string_split(electric_utility, '||'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS u
  FROM cur WHERE electric_utility IS NOT NULL
),
pairs AS (SELECT dol_vehicle_id, model_year, ev_type, unnest(u) AS utility FROM lists)
SELECT utility, model_year, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS BIGINT) AS n_bev,
       CAST(count(*) FILTER (WHERE ev_type = 'Plug-in Hybrid Electric Vehicle (PHEV)') AS BIGINT) AS n_phev
FROM pairs GROUP BY utility, model_year
