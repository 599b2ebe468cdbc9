SELECT id, station_name, fuel_type_code, city, state, status_code, access_code, latitude, longitude,
       connectors, network_id, network_name, network_site_code, open_date, updated_at, fetched_at
FROM distinct_station_records
WHERE fetched_at IS NOT NULL
