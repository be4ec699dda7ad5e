-- Share and rank of each normalised make among the rows of its VIN prefix.
WITH c AS (
  SELECT vin_prefix, upper(trim(make, ' ')) AS make_norm, count(*) AS n_rows
  FROM ev_registrations WHERE make IS NOT NULL AND trim(make, ' ') <> ''
  GROUP BY 1, 2
)
SELECT vin_prefix, make_norm, CAST(n_rows AS BIGINT) AS n_rows,
       n_rows / CAST(sum(n_rows) OVER (PARTITION BY vin_prefix) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY vin_prefix ORDER BY n_rows DESC, make_norm ASC) AS INTEGER) AS rank
FROM c
