WITH cells AS (
    SELECT 'stage_complaints' AS table_name, *
    FROM (UNPIVOT (SELECT model_year::DOUBLE AS model_year, injuries, deaths FROM stage_complaints) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_fuel_economy', *
    FROM (
        UNPIVOT (
            SELECT model_year::DOUBLE AS model_year, city08, highway08, comb08, co2, fuelcost08
            FROM stage_fuel_economy
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'stage_stations', * FROM (UNPIVOT (SELECT latitude, longitude FROM stage_stations) ON COLUMNS(*))
), listed AS (
    SELECT 'stage_complaints' AS table_name, unnest(['model_year', 'injuries', 'deaths']) AS name
    UNION ALL
    SELECT 'stage_fuel_economy', unnest(['model_year', 'city08', 'highway08', 'comb08', 'co2', 'fuelcost08'])
    UNION ALL
    SELECT 'stage_stations', unnest(['latitude', 'longitude'])
)
SELECT table_name, name AS column_name, count(value) AS value_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       median(value) AS median_value
FROM listed LEFT JOIN (SELECT * FROM cells WHERE isfinite(value)) USING (table_name, name)
GROUP BY ALL
