SELECT state, fuel_type, status_code, count(station_name) AS station_count FROM stage_stations GROUP BY ALL
