-- Rows with a range; a NULL make is filled with the most frequent make among those rows.
WITH ranged AS (SELECT * FROM ev_registrations WHERE electric_range IS NOT NULL),
fill AS (
  SELECT make FROM ranged WHERE make IS NOT NULL
  GROUP BY make ORDER BY count(*) DESC, make ASC LIMIT 1
)
SELECT r.dol_vehicle_id, r.loaded_at, coalesce(r.make, (SELECT make FROM fill)) AS make
FROM ranged r
