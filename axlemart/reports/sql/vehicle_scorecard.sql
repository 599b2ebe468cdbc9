SELECT d.*, coalesce(complaints, 0)::BIGINT AS complaint_count, coalesce(injuries, 0) AS total_injuries,
       coalesce(deaths, 0) AS total_deaths, coalesce(fuels, 0) AS fuel_types, best_combined_mpg, lowest_fuel_cost
FROM dim_vehicle d
LEFT JOIN (
    SELECT vehicle_key, sum(complaint_count) AS complaints, sum(total_injuries) AS injuries,
           sum(total_deaths) AS deaths
    FROM fact_complaints
    GROUP BY ALL
) USING (vehicle_key)
LEFT JOIN (
    SELECT vehicle_key, count(fuel_type_key) AS fuels, max(avg_combined_mpg) AS best_combined_mpg,
           min(avg_fuel_cost) AS lowest_fuel_cost
    FROM fact_fuel_economy
    GROUP BY ALL
) USING (vehicle_key)
