WITH supply AS (
    SELECT CASE fuel_type WHEN 'BD' THEN 'DIESEL' WHEN 'RD' THEN 'DIESEL' WHEN 'ELEC' THEN 'ELECTRICITY'
                          WHEN 'E85' THEN 'GASOLINE OR E85' WHEN 'HY' THEN 'HYDROGEN'
                          WHEN 'CNG' THEN 'CNG' WHEN 'LPG' THEN 'LPG' END AS rated_fuel,
           station_name, state
    FROM stage_stations
    WHERE status_code = 'E' AND station_name IS NOT NULL
), demand AS (
    SELECT fuel_type AS rated_fuel, count(DISTINCT (make, model, model_year)) AS vehicle_count
    FROM drop_null_keys
    WHERE fuel_type IN ('CNG', 'DIESEL', 'ELECTRICITY', 'GASOLINE OR E85', 'HYDROGEN', 'LPG')
    GROUP BY ALL
)
SELECT rated_fuel, vehicle_count, count(station_name) AS open_stations, count(DISTINCT state) AS states_served,
       count(station_name) / vehicle_count AS stations_per_vehicle
FROM demand LEFT JOIN supply USING (rated_fuel)
GROUP BY rated_fuel, vehicle_count
