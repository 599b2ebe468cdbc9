SELECT * FROM profile_shape
UNION ALL
SELECT 'station_updates', (SELECT count(*) FROM station_updates), column_count + 1
FROM profile_shape
WHERE table_name = 'fuel_stations'
