-- Quartiles (linear interpolation), whiskers within 1.5 IQR and outliers of known ranges per upper-cased make.
WITH r AS (
  SELECT upper(make) AS make, CAST(electric_range AS DOUBLE) AS x FROM ev_registrations
  WHERE electric_range IS NOT NULL AND electric_range <> 0 AND make IS NOT NULL
),
q AS (
  SELECT make, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM r GROUP BY make
)
SELECT q.make, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(r.x) FILTER (WHERE r.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(r.x) FILTER (WHERE r.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       CAST(count(*) FILTER (WHERE r.x < q.q1 - 1.5 * (q.q3 - q.q1) OR r.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM q JOIN r USING (make)
GROUP BY q.make, q.n, q.q1, q.median, q.q3
