SELECT state,
       count(*) FILTER (fuel_type = 'ELEC') AS elec, count(*) FILTER (fuel_type = 'E85') AS e85,
       count(*) FILTER (fuel_type = 'LPG') AS lpg, count(*) FILTER (fuel_type = 'CNG') AS cng,
       count(*) FILTER (fuel_type = 'BD') AS bd, count(*) FILTER (fuel_type = 'RD') AS rd,
       count(*) FILTER (fuel_type = 'LNG') AS lng, count(*) FILTER (fuel_type = 'HY') AS hy,
       count(*) - (elec + e85 + lpg + cng + bd + rd + lng + hy) AS other_fuel,
       count(*) AS station_count, elec / count(*) AS elec_share
FROM stage_stations
WHERE status_code = 'E' AND station_name IS NOT NULL
GROUP BY state
