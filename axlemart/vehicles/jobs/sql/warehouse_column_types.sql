-- Each table is stacked with a row of nulls, so that an empty one still shows its columns.
WITH served AS (
    SELECT 'dim_vehicle' AS table_name, to_json(t) AS record
    FROM (SELECT * FROM dim_vehicle UNION ALL BY NAME SELECT NULL AS vehicle_key) t
    UNION ALL
    SELECT 'dim_location', to_json(t)
    FROM (SELECT * FROM dim_location UNION ALL BY NAME SELECT NULL AS location_key) t
    UNION ALL
    SELECT 'dim_fuel_type', to_json(t)
    FROM (SELECT * FROM dim_fuel_type UNION ALL BY NAME SELECT NULL AS fuel_type_key) t
    UNION ALL
    SELECT 'fact_complaints', to_json(t)
    FROM (SELECT * FROM fact_complaints UNION ALL BY NAME SELECT NULL AS vehicle_key) t
    UNION ALL
    SELECT 'fact_fuel_economy', to_json(t)
    FROM (SELECT * FROM fact_fuel_economy UNION ALL BY NAME SELECT NULL AS vehicle_key) t
    UNION ALL
    SELECT 'fact_fuel_stations', to_json(t)
    FROM (SELECT * FROM fact_fuel_stations UNION ALL BY NAME SELECT NULL AS location_key) t
    UNION ALL
    SELECT 'complaints_processed', to_json(t)
    FROM (SELECT * FROM clean_complaints UNION ALL BY NAME SELECT NULL AS record_id) t
), cells AS (
    SELECT table_name, column_name, ordinal::INT AS ordinal, record ->> column_name AS value,
           CASE WHEN regexp_matches(column_name, '_(key|id|count)$') THEN 'INT'
                WHEN table_name = 'dim_vehicle' AND column_name = 'model_year' THEN 'INT'
                WHEN regexp_matches(column_name, '^(avg|total)_') THEN 'FLOAT'
                ELSE 'VARCHAR(255)' END AS sql_type
    FROM (
        SELECT *, unnest(json_keys(record)) AS column_name,
               generate_subscripts(json_keys(record), 1) AS ordinal
        FROM served
    )
)
SELECT table_name, column_name, ordinal, sql_type,
       max(length(value)) FILTER (sql_type = 'VARCHAR(255)')::INT AS max_length,
       count(value) FILTER (CASE sql_type WHEN 'INT' THEN try_cast(value AS INT) IS NULL
                                          WHEN 'FLOAT' THEN NOT isfinite(try_cast(value AS DOUBLE))
                                          ELSE length(value) > 255 END) AS misfit_count,
       misfit_count = 0 AS fits
FROM cells
GROUP BY table_name, column_name, ordinal, sql_type
