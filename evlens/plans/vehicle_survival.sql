-- Kaplan-Meier estimate of vehicles staying registered, per vehicle type and whole year.
WITH events AS (
    SELECT dol_vehicle_id, registered_at AS happened, 0 AS kind, epoch_us(loaded_at) AS number, 'UPSERT' AS op, ev_type
    FROM ev_registrations
    UNION ALL
    SELECT dol_vehicle_id, changed_at, 1, change_id, upper(trim(op)), ev_type
    FROM registration_updates WHERE upper(trim(op)) IN ('UPSERT', 'DELETE')
), vehicles AS (
    SELECT min(happened) FILTER (op = 'UPSERT') AS start,
           arg_max(struct_pack(happened, op), (happened, kind, number)) AS finish,
           arg_max(struct_pack(ev_type), (happened, kind, number)) FILTER (op = 'UPSERT') AS seen
    FROM events GROUP BY dol_vehicle_id HAVING start IS NOT NULL
), spans AS (
    SELECT seen.ev_type AS ev_type, finish.op = 'DELETE' AS gone,
           (epoch_us(CASE WHEN gone THEN finish.happened ELSE (SELECT max(happened) FROM events) END) - epoch_us(start)) // 86400000000 AS days
    FROM vehicles
), daily AS (
    SELECT ev_type, days, count(*) FILTER (gone) AS n_left, sum(count(*)) OVER (PARTITION BY ev_type ORDER BY days DESC) AS n_there
    FROM spans GROUP BY ev_type, days
), ages AS (
    SELECT unnest(range(1, (SELECT max(days) // 365 FROM spans) + 1))::INTEGER AS age_years
)
SELECT s.ev_type, a.age_years, count(*) AS n_at_risk,
       (SELECT coalesce(product(1 - d.n_left / d.n_there), 1) FROM daily d
        WHERE d.ev_type IS NOT DISTINCT FROM s.ev_type AND d.days < 365 * a.age_years) AS survival
FROM ages a JOIN spans s ON s.days >= 365 * a.age_years
GROUP BY s.ev_type, a.age_years
