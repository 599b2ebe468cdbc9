SELECT station_name, fuel_type, city, state, status_code, latitude, longitude
FROM station_versions
WHERE fetched_at IS NULL
