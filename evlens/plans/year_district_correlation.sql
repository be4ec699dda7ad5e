-- Pearson r of model year and district over rows with a known range, year and district.
WITH v AS (
  SELECT CAST(model_year AS DOUBLE) AS y, CAST(legislative_district AS DOUBLE) AS d FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND model_year IS NOT NULL AND legislative_district IS NOT NULL
),
m AS (SELECT regr_count(d, y) AS n, regr_sxy(d, y) AS sxy, regr_sxx(d, y) AS sxx, regr_syy(d, y) AS syy FROM v)
SELECT CASE WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r, CAST(n AS BIGINT) AS n FROM m
