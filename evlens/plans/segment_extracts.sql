-- Battery-electric and plug-in hybrid rows with a known range, as numbers.
SELECT
    CASE ev_type WHEN 'Battery Electric Vehicle (BEV)' THEN 'BEV' ELSE 'PHEV' END AS segment,
    dol_vehicle_id,
    CAST(model_year AS DOUBLE) AS model_year,
    CAST(legislative_district AS DOUBLE) AS legislative_district,
    CAST(electric_range AS DOUBLE) AS electric_range,
    CAST(nullif(base_msrp, 0) AS DOUBLE) AS base_msrp
FROM ev_registrations
WHERE electric_range <> 0
  AND ev_type IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')
