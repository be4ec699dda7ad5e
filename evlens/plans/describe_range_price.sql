-- Count, mean, sample deviation, min and max of range and price with zeros read as NULL.
WITH v AS (
  SELECT CAST(nullif(electric_range, 0) AS DOUBLE) AS r, CAST(nullif(base_msrp, 0) AS DOUBLE) AS p
  FROM ev_registrations
)
SELECT 'electric_range' AS column_name, CAST(count(r) AS BIGINT) AS n, avg(r) AS mean,
       CASE WHEN count(r) >= 2 THEN stddev_samp(r) END AS stddev, min(r) AS min_value, max(r) AS max_value
FROM v
UNION ALL
SELECT 'base_msrp', CAST(count(p) AS BIGINT), avg(p), CASE WHEN count(p) >= 2 THEN stddev_samp(p) END, min(p), max(p)
FROM v
