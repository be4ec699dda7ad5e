-- Rows whose location and utility fields are all present, without the district column.
SELECT dol_vehicle_id, vin_prefix, county, city, state, postal_code, model_year, make, model, ev_type,
       cafv_eligibility, electric_range, base_msrp, vehicle_location, electric_utility, census_tract,
       registered_at, loaded_at
FROM ev_registrations
WHERE county IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
  AND electric_utility IS NOT NULL AND census_tract IS NOT NULL AND vehicle_location IS NOT NULL
