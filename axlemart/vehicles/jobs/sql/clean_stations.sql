SELECT * EXCLUDE (fetched_at) FROM typed_station_records WHERE fetched_at IS NULL
