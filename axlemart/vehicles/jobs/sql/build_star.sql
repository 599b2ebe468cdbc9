SELECT 'dim_vehicle' AS table_name, count(*) AS row_count, 0::BIGINT AS unmatched_rows,
       NULL::DOUBLE AS measure_total
FROM dim_vehicle
UNION ALL SELECT 'dim_location', count(*), 0, NULL FROM dim_location
UNION ALL SELECT 'dim_fuel_type', count(*), 0, NULL FROM dim_fuel_type
UNION ALL
SELECT 'fact_complaints', count(*), count(*) - count(vehicle_key + location_key), coalesce(sum(complaint_count), 0)
FROM fact_complaints
UNION ALL
SELECT 'fact_fuel_economy', count(*), count(*) - count(vehicle_key + fuel_type_key),
       coalesce(sum(avg_combined_mpg), 0)
FROM fact_fuel_economy
UNION ALL
SELECT 'fact_fuel_stations', count(*), count(*) - count(location_key + fuel_type_key),
       coalesce(sum(station_count), 0)
FROM fact_fuel_stations
