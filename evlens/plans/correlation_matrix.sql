-- Pearson matrix of range, price and model year over complete rows, long form.
WITH complete AS (
  SELECT * FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
    AND model_year IS NOT NULL AND legislative_district IS NOT NULL
),
v AS (SELECT CAST(electric_range AS DOUBLE) AS a, CAST(base_msrp AS DOUBLE) AS b, CAST(model_year AS DOUBLE) AS c FROM complete),
m AS (
  SELECT count(*) AS n,
         regr_sxx(a, a) AS aa, regr_sxx(b, b) AS bb, regr_sxx(c, c) AS cc,
         regr_sxy(b, a) AS ab, regr_sxy(c, a) AS ac, regr_sxy(c, b) AS bc
  FROM v
),
cells AS (
  SELECT 'electric_range' AS col_x, 'electric_range' AS col_y, aa AS sxy, aa AS sxx, aa AS syy, n FROM m
  UNION ALL SELECT 'electric_range', 'base_msrp', ab, aa, bb, n FROM m
  UNION ALL SELECT 'electric_range', 'model_year', ac, aa, cc, n FROM m
  UNION ALL SELECT 'base_msrp', 'electric_range', ab, bb, aa, n FROM m
  UNION ALL SELECT 'base_msrp', 'base_msrp', bb, bb, bb, n FROM m
  UNION ALL SELECT 'base_msrp', 'model_year', bc, bb, cc, n FROM m
  UNION ALL SELECT 'model_year', 'electric_range', ac, cc, aa, n FROM m
  UNION ALL SELECT 'model_year', 'base_msrp', bc, cc, bb, n FROM m
  UNION ALL SELECT 'model_year', 'model_year', cc, cc, cc, n FROM m
)
SELECT col_x, col_y, CASE WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM cells
