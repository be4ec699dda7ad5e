-- Mean range and rows per (model year, upper-cased untrimmed make).
WITH complete AS (
  SELECT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT model_year, upper(make) AS make, avg(CAST(electric_range AS DOUBLE)) AS mean_range, CAST(count(*) AS BIGINT) AS n
FROM complete GROUP BY 1, 2
