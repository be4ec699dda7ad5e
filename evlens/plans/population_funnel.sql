-- Row counts of each study population, from the raw table to distinct complete rows.
WITH r AS (SELECT * FROM ev_registrations),
ranged AS (SELECT * FROM r WHERE electric_range IS NOT NULL AND electric_range <> 0),
districted AS (SELECT * FROM ranged WHERE model_year IS NOT NULL AND legislative_district IS NOT NULL),
complete AS (SELECT * FROM districted WHERE base_msrp IS NOT NULL AND base_msrp <> 0)
SELECT 1 AS step, 'raw' AS population, CAST((SELECT count(*) FROM r) AS BIGINT) AS n
UNION ALL SELECT 2, 'clean', (SELECT count(*) FROM r)
UNION ALL SELECT 3, 'ranged', (SELECT count(*) FROM ranged)
UNION ALL SELECT 4, 'districted', (SELECT count(*) FROM districted)
UNION ALL SELECT 5, 'complete', (SELECT count(*) FROM complete)
UNION ALL SELECT 6, 'deduped', (SELECT count(*) FROM (SELECT DISTINCT * FROM complete))
