-- Mean known range per upper-cased make with a 95% normal interval (z = 1.959964).
WITH s AS (
  SELECT upper(make) AS make, count(*) AS n, avg(CAST(electric_range AS DOUBLE)) AS mean_range,
         CASE WHEN count(*) >= 2 THEN stddev_samp(CAST(electric_range AS DOUBLE)) END AS stddev
  FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND make IS NOT NULL
  GROUP BY 1
)
SELECT make, CAST(n AS BIGINT) AS n, mean_range, stddev,
       mean_range - 1.959964 * stddev / sqrt(n) AS ci_lo, mean_range + 1.959964 * stddev / sqrt(n) AS ci_hi
FROM s
