-- Distinct (range, price) points where both are known, with rows per point.
SELECT electric_range, base_msrp, CAST(count(*) AS BIGINT) AS n FROM ev_registrations
WHERE electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
GROUP BY 1, 2
