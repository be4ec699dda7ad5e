-- Pearson r for each ordered pair of range and price (zeros as NULL); NULL when undefined.
WITH v AS (SELECT CAST(nullif(electric_range, 0) AS DOUBLE) AS r, CAST(nullif(base_msrp, 0) AS DOUBLE) AS p FROM ev_registrations),
m AS (
  SELECT regr_count(p, r) AS n, regr_sxy(p, r) AS sxy, regr_sxx(p, r) AS sxx, regr_syy(p, r) AS syy,
         regr_count(r, r) AS nr, regr_sxx(r, r) AS srr, regr_count(p, p) AS np, regr_sxx(p, p) AS spp
  FROM v
)
SELECT 'electric_range' AS col_x, 'electric_range' AS col_y, CASE WHEN nr >= 2 AND srr > 0 THEN srr / sqrt(srr * srr) END AS r FROM m
UNION ALL SELECT 'electric_range', 'base_msrp', CASE WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END FROM m
UNION ALL SELECT 'base_msrp', 'electric_range', CASE WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END FROM m
UNION ALL SELECT 'base_msrp', 'base_msrp', CASE WHEN np >= 2 AND spp > 0 THEN spp / sqrt(spp * spp) END FROM m
