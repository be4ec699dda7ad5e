-- The three electric models of a combustion model's year that are closest in median list price.
WITH vehicles AS (
    SELECT true AS electric, dol_vehicle_id,
           max_by(struct_pack(k := make, m := model, y := model_year, p := base_msrp, r := electric_range), loaded_at) AS v
    FROM ev_registrations GROUP BY dol_vehicle_id
    UNION ALL
    SELECT false, dol_vehicle_id,
           max_by(struct_pack(k := make, m := model, y := model_year, p := base_msrp, r := NULL::INTEGER), loaded_at)
    FROM combustion_registrations GROUP BY dol_vehicle_id
), models AS (
    SELECT electric, upper(trim(v.k, ' ')) AS make, upper(trim(v.m, ' ')) AS model, v.y AS model_year,
           quantile_cont(nullif(v.p, 0)::DOUBLE, 0.5) AS price, quantile_cont(nullif(v.r, 0)::DOUBLE, 0.5) AS electric_range
    FROM vehicles WHERE trim(v.k, ' ') <> '' AND trim(v.m, ' ') <> '' AND v.y IS NOT NULL
    GROUP BY ALL HAVING price IS NOT NULL
)
SELECT c.make, c.model, c.model_year,
       row_number() OVER (PARTITION BY c.make, c.model, c.model_year ORDER BY abs(e.price - c.price), e.make, e.model) AS rank,
       c.price, e.make AS electric_make, e.model AS electric_model, e.price AS electric_price, e.electric_range
FROM models c JOIN models e ON e.electric AND NOT c.electric AND e.model_year = c.model_year
QUALIFY rank <= 3
