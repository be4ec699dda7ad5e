-- Latest registration per vehicle with the change feed applied: the winning change (greatest changed_at,
-- then change_id) replaces the row (UPSERT) or removes it (DELETE); unchanged vehicles keep their row.
WITH base AS (
  SELECT * FROM ev_registrations
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY loaded_at DESC) = 1
),
changes AS (
  SELECT * EXCLUDE (op), upper(trim(op, ' ')) AS op FROM (SELECT DISTINCT * FROM registration_updates)
  WHERE upper(trim(op, ' ')) IN ('UPSERT', 'DELETE')
),
winners AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT w.dol_vehicle_id, w.vin_prefix, w.county, w.city, w.state, w.postal_code, w.model_year, w.make, w.model,
       w.ev_type, w.cafv_eligibility, w.electric_range, w.base_msrp, w.legislative_district, w.vehicle_location,
       w.electric_utility, w.census_tract, w.change_id AS last_change_id, w.changed_at AS last_changed_at
FROM winners w WHERE w.op = 'UPSERT'
UNION ALL
SELECT b.dol_vehicle_id, b.vin_prefix, b.county, b.city, b.state, b.postal_code, b.model_year, b.make, b.model,
       b.ev_type, b.cafv_eligibility, b.electric_range, b.base_msrp, b.legislative_district, b.vehicle_location,
       b.electric_utility, b.census_tract, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP)
FROM base b WHERE b.dol_vehicle_id NOT IN (SELECT dol_vehicle_id FROM winners)
