-- Per vehicle type and month from its first to last month: registrations, running total, monthly change.
WITH regs AS (SELECT DISTINCT dol_vehicle_id, registered_at, ev_type FROM ev_registrations),
counts AS (
  SELECT ev_type, last_day(CAST(registered_at AS DATE)) AS month_end, count(*) AS n FROM regs GROUP BY 1, 2
),
spans AS (SELECT ev_type, min(month_end) AS first, max(month_end) AS last FROM counts GROUP BY 1),
months AS (
  SELECT ev_type, last_day(CAST(m AS DATE)) AS month_end
  FROM spans, unnest(generate_series(date_trunc('month', first), date_trunc('month', last), INTERVAL 1 MONTH)) AS t(m)
),
filled AS (
  SELECT m.ev_type, m.month_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM months m LEFT JOIN counts c ON m.ev_type IS NOT DISTINCT FROM c.ev_type AND m.month_end = c.month_end
)
SELECT ev_type, month_end, n,
       CAST(sum(n) OVER (PARTITION BY ev_type ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative,
       CAST(n - lag(n) OVER (PARTITION BY ev_type ORDER BY month_end) AS BIGINT) AS change
FROM filled
