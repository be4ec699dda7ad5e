-- VIN prefixes whose rows name more than one (make, model, model year), normalised.
WITH r AS (
  SELECT vin_prefix, upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model, model_year
  FROM ev_registrations WHERE make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL
)
SELECT vin_prefix, CAST(count(DISTINCT (make, model, model_year)) AS BIGINT) AS n_variants,
       CAST(count(*) AS BIGINT) AS n_rows
FROM r GROUP BY vin_prefix HAVING count(DISTINCT (make, model, model_year)) > 1
