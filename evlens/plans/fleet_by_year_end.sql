WITH events AS (
    SELECT dol_vehicle_id, registered_at AS happened, 0 AS kind, epoch_us(loaded_at) AS number, 'UPSERT' AS op, county, ev_type
    FROM ev_registrations
    UNION ALL
    SELECT dol_vehicle_id, changed_at, 1, change_id, upper(trim(op)), county, ev_type
    FROM registration_updates WHERE upper(trim(op)) IN ('UPSERT', 'DELETE')
), years AS (
    SELECT unnest(range((SELECT min(year(happened)) FROM events), (SELECT max(year(happened)) FROM events) + 1)) AS year
), states AS (
    SELECT y.year, e.*, row_number() OVER (PARTITION BY y.year, dol_vehicle_id ORDER BY happened DESC, kind DESC, number DESC) AS place
    FROM years y JOIN events e ON year(e.happened) <= y.year
)
SELECT year, county, count(*) AS n_vehicles, count(*) FILTER (ev_type = 'Battery Electric Vehicle (BEV)') AS n_bev
FROM states WHERE place = 1 AND op = 'UPSERT' GROUP BY year, county
