-- Range against price points per segment (BEV or PHEV) where both are known.
SELECT CASE WHEN ev_type = 'Battery Electric Vehicle (BEV)' THEN 'BEV' ELSE 'PHEV' END AS segment,
       electric_range, base_msrp, CAST(count(*) AS BIGINT) AS n
FROM ev_registrations
WHERE ev_type IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')
  AND electric_range IS NOT NULL AND electric_range <> 0 AND base_msrp IS NOT NULL AND base_msrp <> 0
GROUP BY 1, 2, 3
