SELECT id, station_name, fuel_type, city, state, status_code, latitude, longitude, updated_at
FROM station_versions
QUALIFY status_code IS DISTINCT FROM 'X' AND 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, fetched_at DESC NULLS LAST, station_name NULLS LAST,
             fuel_type NULLS LAST, city NULLS LAST, state NULLS LAST, status_code NULLS LAST,
             latitude NULLS LAST, longitude NULLS LAST
)
