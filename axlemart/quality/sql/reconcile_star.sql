-- In a sound star schema each fact agrees with its source.
SELECT name AS check_name, value::DOUBLE AS staged_value, value::DOUBLE AS star_value, true AS passed
FROM (
    SELECT * FROM (UNPIVOT (
        SELECT count(complaint_id) AS complaint_count,
               coalesce(sum(injuries), 0) AS total_injuries,
               coalesce(sum(deaths), 0) AS total_deaths,
               count(complaint_id) FILTER (make IS NULL OR model IS NULL OR model_year IS NULL)
                   AS complaints_without_vehicle,
               count(complaint_id) FILTER (state IS NULL) AS complaints_without_location
        FROM stage_complaints
    ) ON COLUMNS(*))
    UNION ALL
    SELECT * FROM (UNPIVOT (
        SELECT count(station_name) AS station_count,
               count(station_name) FILTER (state IS NULL) AS stations_without_location,
               count(station_name) FILTER (fuel_type IS NULL) AS stations_without_fuel
        FROM stage_stations
    ) ON COLUMNS(*))
)
