-- Validity interval of every valid change per vehicle, ordered by changed_at then change_id.
WITH changes AS (
  SELECT DISTINCT change_id, dol_vehicle_id, changed_at, upper(trim(op, ' ')) AS op FROM registration_updates
  WHERE upper(trim(op, ' ')) IN ('UPSERT', 'DELETE')
)
SELECT change_id, dol_vehicle_id, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AS is_current,
       op = 'DELETE' AS is_deleted
FROM changes
WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY changed_at, change_id)
