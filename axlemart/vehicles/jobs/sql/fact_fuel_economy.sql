SELECT row_number() OVER (ORDER BY vehicle_key NULLS LAST, fuel_type_key NULLS LAST) AS fuel_economy_fact_key,
       vehicle_key, fuel_type_key,
       avg(city08) AS avg_city_mpg, avg(highway08) AS avg_highway_mpg, avg(comb08) AS avg_combined_mpg,
       avg(co2) AS avg_co2_emissions, avg(fuelcost08) AS avg_fuel_cost
FROM lookup_single_key LEFT JOIN dim_vehicle USING (make, model, model_year)
GROUP BY vehicle_key, fuel_type_key
