WITH registrations AS (
    SELECT DISTINCT dol_vehicle_id, registered_at, county, true AS electric FROM ev_registrations WHERE county IS NOT NULL
    UNION ALL
    SELECT DISTINCT dol_vehicle_id, registered_at, county, false FROM combustion_registrations WHERE county IS NOT NULL
), yearly AS (
    SELECT county, year(registered_at) AS year, count(*) FILTER (electric) AS n_electric, count(*) FILTER (NOT electric) AS n_combustion
    FROM registrations GROUP BY ALL
), shares AS (
    SELECT *, n_electric / (n_electric + n_combustion) AS electric_share FROM yearly
)
SELECT s.*, s.electric_share - b.electric_share AS share_change
FROM shares s LEFT JOIN shares b ON b.county = s.county AND b.year = s.year - 1
