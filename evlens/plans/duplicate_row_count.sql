-- Complete rows, distinct complete rows over all columns, and the difference.
WITH complete AS (
  SELECT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT CAST((SELECT count(*) FROM complete) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM complete)) AS BIGINT) AS n_distinct,
       CAST((SELECT count(*) FROM complete) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complete)) AS BIGINT)
         AS n_duplicates
