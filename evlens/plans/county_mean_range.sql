-- Mean range and rows per non-NULL county over complete rows.
WITH complete AS (
  SELECT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT county, avg(CAST(electric_range AS DOUBLE)) AS mean_range, CAST(count(*) AS BIGINT) AS n
FROM complete WHERE county IS NOT NULL GROUP BY county ORDER BY mean_range DESC, county
