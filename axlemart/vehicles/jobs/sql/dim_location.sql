SELECT row_number() OVER (ORDER BY state, city NULLS LAST) AS location_key, *
FROM (SELECT state, city FROM stage_complaints UNION SELECT state, city FROM stage_stations)
WHERE state IS NOT NULL
