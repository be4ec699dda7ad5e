WITH vehicles AS (
    SELECT 1 AS electric, dol_vehicle_id, max_by(struct_pack(y := model_year, p := base_msrp), loaded_at) AS v
    FROM ev_registrations GROUP BY dol_vehicle_id
    UNION ALL
    SELECT 0, dol_vehicle_id, max_by(struct_pack(y := model_year, p := base_msrp), loaded_at)
    FROM combustion_registrations GROUP BY dol_vehicle_id
), yearly AS (
    SELECT v.y AS model_year,
           count(*) FILTER (electric = 1) AS n_electric,
           count(*) FILTER (electric = 0) AS n_combustion,
           quantile_cont(v.p::double, 0.5) FILTER (electric = 1) AS median_electric,
           quantile_cont(v.p::double, 0.5) FILTER (electric = 0) AS median_combustion
    FROM vehicles WHERE v.p <> 0 AND v.y IS NOT NULL GROUP BY v.y
)
SELECT *, median_electric / median_combustion - 1 AS premium FROM yearly
