-- Distinct (vehicle, registration time) pairs per calendar month they took effect.
SELECT last_day(CAST(registered_at AS DATE)) AS month_end, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT dol_vehicle_id, registered_at FROM ev_registrations)
GROUP BY 1
