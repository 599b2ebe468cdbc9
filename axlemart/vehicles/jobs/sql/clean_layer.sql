SELECT table_name, table_name || '_processed' AS output_name, raw_rows,
       raw_rows - distinct_rows AS duplicate_rows, distinct_rows - processed_rows AS filtered_rows, processed_rows
FROM (
    SELECT 'complaints', (SELECT count(*) FROM complaints),
           (SELECT count(*) FROM clean_complaints), (SELECT count(*) FROM clean_complaints)
    UNION ALL
    SELECT 'fuel_economy', (SELECT count(*) FROM fuel_economy),
           (SELECT count(*) FROM distinct_fuel_economy), (SELECT count(*) FROM clean_fuel_economy)
    UNION ALL
    SELECT 'fuel_stations', (SELECT count(*) FROM fuel_stations),
           (SELECT count(*) FROM clean_stations), (SELECT count(*) FROM clean_stations)
    UNION ALL
    SELECT 'station_updates', (SELECT count(*) FROM station_updates),
           (SELECT count(*) FROM clean_generic), (SELECT count(*) FROM clean_generic)
) AS counts (table_name, raw_rows, distinct_rows, processed_rows)
