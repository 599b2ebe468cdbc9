SELECT make, state, sum(complaint_count)::BIGINT AS complaint_count,
       sum(total_injuries) AS total_injuries, sum(total_deaths) AS total_deaths
FROM fact_complaints
LEFT JOIN dim_vehicle USING (vehicle_key)
LEFT JOIN dim_location USING (location_key)
GROUP BY ALL
