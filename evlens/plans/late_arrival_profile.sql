-- Rows and the largest delay in hours per bucket of load time minus registration time.
WITH d AS (SELECT epoch_us(loaded_at) - epoch_us(registered_at) AS delay FROM ev_registrations),
b AS (
  SELECT CASE WHEN delay < 86400000000 * 1 THEN 'under_1_day'
              WHEN delay < 86400000000 * 7 THEN 'under_7_days'
              WHEN delay < 86400000000 * 30 THEN 'under_30_days'
              WHEN delay < 86400000000 * 90 THEN 'under_90_days'
              WHEN delay < 86400000000 * 365 THEN 'under_365_days'
              ELSE 'later' END AS bucket, delay
  FROM d
)
SELECT bucket, CAST(count(*) AS BIGINT) AS n, CAST(max(delay) AS DOUBLE) / 3600000000.0 AS max_delay_hours
FROM b GROUP BY bucket
