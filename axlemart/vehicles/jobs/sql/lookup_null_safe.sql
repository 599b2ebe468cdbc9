SELECT s.*, location_key
FROM stage_stations s
LEFT JOIN dim_location d ON s.state = d.state AND s.city IS NOT DISTINCT FROM d.city
