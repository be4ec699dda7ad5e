-- Distinct registrations per county and year they took effect, with the change and growth from the year before.
WITH regs AS (
  SELECT DISTINCT dol_vehicle_id, registered_at, county FROM ev_registrations WHERE county IS NOT NULL
),
counts AS (SELECT county, year(registered_at) AS year, count(*) AS n FROM regs GROUP BY 1, 2),
spans AS (SELECT county, min(year) AS first, max(year) AS last FROM counts GROUP BY 1),
years AS (SELECT county, unnest(range(first, last + 1)) AS year FROM spans),
filled AS (
  SELECT y.county, CAST(y.year AS INTEGER) AS year, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM years y LEFT JOIN counts c ON y.county = c.county AND y.year = c.year
)
SELECT county, year, n,
       CAST(n - lag(n) OVER (PARTITION BY county ORDER BY year) AS BIGINT) AS change,
       CASE WHEN lag(n) OVER (PARTITION BY county ORDER BY year) > 0
            THEN (n - lag(n) OVER (PARTITION BY county ORDER BY year)) / CAST(lag(n) OVER (PARTITION BY county ORDER BY year) AS DOUBLE)
       END AS growth
FROM filled
