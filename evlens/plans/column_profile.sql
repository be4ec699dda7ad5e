-- Type, missing values, distinct values (NULL counted once), zeros and empty text per column.
SELECT CAST(1 AS INTEGER) AS position, 'dol_vehicle_id' AS column_name, 'bigint' AS data_type,
       CAST(count(*) FILTER (WHERE dol_vehicle_id IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT dol_vehicle_id) + max(CASE WHEN dol_vehicle_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE dol_vehicle_id = 0) AS BIGINT) AS n_zero,
       CAST(NULL AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'vin_prefix' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE vin_prefix IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT vin_prefix) + max(CASE WHEN vin_prefix IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(vin_prefix) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'county' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE county IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT county) + max(CASE WHEN county IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(county) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'city' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(city) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'state' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(state) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'postal_code' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE postal_code IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT postal_code) + max(CASE WHEN postal_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(postal_code) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'model_year' AS column_name, 'int' AS data_type,
       CAST(count(*) FILTER (WHERE model_year IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT model_year) + max(CASE WHEN model_year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE model_year = 0) AS BIGINT) AS n_zero,
       CAST(NULL AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'make' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE make IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT make) + max(CASE WHEN make IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(make) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'model' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE model IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT model) + max(CASE WHEN model IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(model) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'ev_type' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE ev_type IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT ev_type) + max(CASE WHEN ev_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(ev_type) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'cafv_eligibility' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE cafv_eligibility IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT cafv_eligibility) + max(CASE WHEN cafv_eligibility IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(cafv_eligibility) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'electric_range' AS column_name, 'int' AS data_type,
       CAST(count(*) FILTER (WHERE electric_range IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT electric_range) + max(CASE WHEN electric_range IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE electric_range = 0) AS BIGINT) AS n_zero,
       CAST(NULL AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'base_msrp' AS column_name, 'int' AS data_type,
       CAST(count(*) FILTER (WHERE base_msrp IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT base_msrp) + max(CASE WHEN base_msrp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE base_msrp = 0) AS BIGINT) AS n_zero,
       CAST(NULL AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'legislative_district' AS column_name, 'int' AS data_type,
       CAST(count(*) FILTER (WHERE legislative_district IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT legislative_district) + max(CASE WHEN legislative_district IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE legislative_district = 0) AS BIGINT) AS n_zero,
       CAST(NULL AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'vehicle_location' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE vehicle_location IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT vehicle_location) + max(CASE WHEN vehicle_location IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(vehicle_location) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'electric_utility' AS column_name, 'string' AS data_type,
       CAST(count(*) FILTER (WHERE electric_utility IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT electric_utility) + max(CASE WHEN electric_utility IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE trim(electric_utility) = '') AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'census_tract' AS column_name, 'bigint' AS data_type,
       CAST(count(*) FILTER (WHERE census_tract IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT census_tract) + max(CASE WHEN census_tract IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE census_tract = 0) AS BIGINT) AS n_zero,
       CAST(NULL AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'registered_at' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(count(*) FILTER (WHERE registered_at IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT registered_at) + max(CASE WHEN registered_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(NULL AS BIGINT) AS n_empty
FROM ev_registrations
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type,
       CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS n_missing,
       CAST(count(DISTINCT loaded_at) + max(CASE WHEN loaded_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(NULL AS BIGINT) AS n_zero,
       CAST(NULL AS BIGINT) AS n_empty
FROM ev_registrations
