-- Most frequent stored make among rows with a range; ties to the smallest make; (NULL, 0) if none.
WITH counts AS (
  SELECT make, count(*) AS n FROM ev_registrations
  WHERE electric_range IS NOT NULL AND make IS NOT NULL
  GROUP BY make
),
top AS (SELECT make, n FROM counts ORDER BY n DESC, make ASC LIMIT 1)
SELECT top.make, CAST(coalesce(top.n, 0) AS BIGINT) AS n
FROM (SELECT 1 AS one) o LEFT JOIN top ON TRUE
