-- Complete rows per stored city, most frequent first, ties by city with NULL last.
WITH complete AS (
  SELECT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT city, CAST(count(*) AS BIGINT) AS n FROM complete GROUP BY city ORDER BY n DESC, city ASC NULLS LAST
