SELECT row_number() OVER (ORDER BY fuel_type) AS fuel_type_key, *
FROM (SELECT fuel_type FROM stage_fuel_economy UNION SELECT fuel_type FROM stage_stations)
WHERE fuel_type IS NOT NULL
