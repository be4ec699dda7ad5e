-- Current vehicles per five-digit postal code (trimmed; five digits or ZIP+4).
WITH cur AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
z AS (
  SELECT CASE WHEN regexp_full_match(trim(postal_code, ' '), '[0-9]{5}(-[0-9]{4})?')
              THEN substr(trim(postal_code, ' '), 1, 5) END AS zip5, ev_type
  FROM cur
)
SELECT zip5, CAST(count(*) AS BIGINT) AS n_vehicles,
       CAST(count(*) FILTER (WHERE ev_type = 'Battery Electric Vehicle (BEV)') AS BIGINT) AS n_bev
FROM z WHERE zip5 IS NOT NULL GROUP BY zip5
