-- Distinct model years, upper-cased models and districts over complete rows; NULL counts once.
WITH complete AS (
  SELECT model_year, upper(model) AS model, legislative_district FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
)
SELECT 'model_year' AS column_name,
       CAST(count(DISTINCT model_year) + max(CASE WHEN model_year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct
FROM complete
UNION ALL
SELECT 'model', CAST(count(DISTINCT model) + max(CASE WHEN model IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM complete
UNION ALL
SELECT 'legislative_district',
       CAST(count(DISTINCT legislative_district) + max(CASE WHEN legislative_district IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM complete
