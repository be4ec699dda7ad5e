-- Complete rows per (third comma part of the location, vehicle type).
WITH complete AS (
  SELECT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT string_split(vehicle_location, ',')[3] AS loc_country, ev_type, CAST(count(*) AS BIGINT) AS n
FROM complete GROUP BY 1, 2 ORDER BY loc_country ASC NULLS FIRST, ev_type
