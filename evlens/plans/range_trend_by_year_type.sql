-- Rows, mean and interpolated median range per (model year, vehicle type) over complete rows.
WITH complete AS (
  SELECT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT model_year, ev_type, CAST(count(*) AS BIGINT) AS n, avg(CAST(electric_range AS DOUBLE)) AS mean_range,
       quantile_cont(CAST(electric_range AS DOUBLE), 0.5) AS median_range
FROM complete GROUP BY 1, 2
