WITH images AS (
    SELECT dol_vehicle_id, 0 AS kind, NULL AS changed_at, NULL AS change_id,
           max_by(struct_pack(r := nullif(electric_range, 0), p := nullif(base_msrp, 0)), loaded_at) AS v
    FROM ev_registrations GROUP BY dol_vehicle_id
    UNION ALL
    SELECT DISTINCT dol_vehicle_id, 1, changed_at, change_id, struct_pack(r := nullif(electric_range, 0), p := nullif(base_msrp, 0))
    FROM registration_updates WHERE upper(trim(op)) = 'UPSERT'
), pairs AS (
    SELECT *, lag(v) OVER w AS old, lag(kind) OVER w AS old_kind FROM images
    WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY kind, changed_at, change_id)
), changes AS (
    SELECT change_id, 'electric_range' AS attribute, dol_vehicle_id, changed_at, old.r AS old_value, v.r AS new_value
    FROM pairs WHERE kind = 1 AND old_kind IS NOT NULL
    UNION ALL
    SELECT change_id, 'base_msrp', dol_vehicle_id, changed_at, old.p, v.p FROM pairs WHERE kind = 1 AND old_kind IS NOT NULL
)
SELECT *, old_value IS NULL AND new_value IS NOT NULL AS is_researched
FROM changes WHERE old_value IS DISTINCT FROM new_value
