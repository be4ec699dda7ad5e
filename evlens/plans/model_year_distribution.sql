-- Complete rows per model year, ascending.
WITH complete AS (
  SELECT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT model_year, CAST(count(*) AS BIGINT) AS n FROM complete GROUP BY model_year ORDER BY model_year NULLS LAST
