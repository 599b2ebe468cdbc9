SELECT make, model, model_year, fuel_type,
       avg(city08) AS avg_city_mpg, avg(highway08) AS avg_highway_mpg, avg(comb08) AS avg_combined_mpg,
       avg(co2) AS avg_co2_emissions, avg(fuelcost08) AS avg_fuel_cost
FROM stage_fuel_economy
GROUP BY ALL
