-- 'train' when the first 8 hex digits of md5('42:' || vehicle id) mod 100 < 80, else 'test'.
WITH modelling AS (
  SELECT DISTINCT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT dol_vehicle_id, loaded_at,
       CASE WHEN CAST(concat('0x', substr(md5(concat('42:', CAST(dol_vehicle_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM modelling
