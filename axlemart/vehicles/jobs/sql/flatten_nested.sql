SELECT id, station_name, fuel_type_code, city, state, status_code, access_code, latitude, longitude,
       connectors, network.id AS network_id, network.name AS network_name,
       network.site.code AS network_site_code, open_date, updated_at
FROM fuel_stations
