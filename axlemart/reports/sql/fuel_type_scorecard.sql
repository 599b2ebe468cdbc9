SELECT d.*, coalesce(vehicles, 0) AS vehicle_count, mean_combined_mpg,
       coalesce(stations, 0)::BIGINT AS station_count, coalesce(locations, 0) AS location_count
FROM dim_fuel_type d
LEFT JOIN (
    SELECT fuel_type_key, count(DISTINCT vehicle_key) AS vehicles, avg(avg_combined_mpg) AS mean_combined_mpg
    FROM fact_fuel_economy
    WHERE vehicle_key IS NOT NULL
    GROUP BY ALL
) USING (fuel_type_key)
LEFT JOIN (
    SELECT fuel_type_key, sum(station_count) AS stations, count(DISTINCT location_key) AS locations
    FROM fact_fuel_stations
    GROUP BY ALL
) USING (fuel_type_key)
