-- Every row with placeholder zeros in range and price as NULL and make and model upper-cased.
SELECT dol_vehicle_id, vin_prefix, county, city, state, postal_code, model_year,
       upper(make) AS make, upper(model) AS model, ev_type, cafv_eligibility,
       nullif(electric_range, 0) AS electric_range, nullif(base_msrp, 0) AS base_msrp,
       legislative_district, vehicle_location, electric_utility, census_tract, registered_at, loaded_at
FROM ev_registrations
