-- NULL count of every column of the raw table.
SELECT 'dol_vehicle_id' AS column_name, CAST(count(*) FILTER (WHERE dol_vehicle_id IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'vin_prefix' AS column_name, CAST(count(*) FILTER (WHERE vin_prefix IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'county' AS column_name, CAST(count(*) FILTER (WHERE county IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'postal_code' AS column_name, CAST(count(*) FILTER (WHERE postal_code IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'model_year' AS column_name, CAST(count(*) FILTER (WHERE model_year IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'make' AS column_name, CAST(count(*) FILTER (WHERE make IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'model' AS column_name, CAST(count(*) FILTER (WHERE model IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'ev_type' AS column_name, CAST(count(*) FILTER (WHERE ev_type IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'cafv_eligibility' AS column_name, CAST(count(*) FILTER (WHERE cafv_eligibility IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'electric_range' AS column_name, CAST(count(*) FILTER (WHERE electric_range IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'base_msrp' AS column_name, CAST(count(*) FILTER (WHERE base_msrp IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'legislative_district' AS column_name, CAST(count(*) FILTER (WHERE legislative_district IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'vehicle_location' AS column_name, CAST(count(*) FILTER (WHERE vehicle_location IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'electric_utility' AS column_name, CAST(count(*) FILTER (WHERE electric_utility IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'census_tract' AS column_name, CAST(count(*) FILTER (WHERE census_tract IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'registered_at' AS column_name, CAST(count(*) FILTER (WHERE registered_at IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
UNION ALL
SELECT 'loaded_at' AS column_name, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS n_missing FROM ev_registrations
