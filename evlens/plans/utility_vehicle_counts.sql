-- Current vehicles per utility after splitting '||' lists; shared = more than one distinct utility.
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
lists AS (
  SELECT dol_vehicle_id, ev_type,
         list_distinct(list_filter(list_transform(string_split(electric_utility, '||'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS u
  FROM cur WHERE electric_utility IS NOT NULL
),
pairs AS (SELECT dol_vehicle_id, ev_type, len(u) AS k, unnest(u) AS utility FROM lists)
SELECT utility, CAST(count(DISTINCT dol_vehicle_id) AS BIGINT) AS n_vehicles,
       CAST(count(DISTINCT dol_vehicle_id) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS BIGINT) AS n_bev,
       CAST(count(DISTINCT dol_vehicle_id) FILTER (WHERE k > 1) AS BIGINT) AS n_shared
FROM pairs GROUP BY utility
