-- Distinct complete rows over all columns.
SELECT DISTINCT * FROM ev_registrations
WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
  AND model_year IS NOT NULL AND legislative_district IS NOT NULL
