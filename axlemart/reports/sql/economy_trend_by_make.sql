SELECT make, model_year, count(*) AS rating_count, avg(comb08) AS avg_combined_mpg,
       avg(co2) FILTER (co2 >= 0) AS avg_co2, lag(model_year) OVER by_year AS previous_year,
       avg(comb08) / nullif(lag(avg(comb08)) OVER by_year, 0) AS mpg_ratio
FROM stage_fuel_economy
WHERE make IS NOT NULL AND model_year IS NOT NULL
GROUP BY make, model_year
WINDOW by_year AS (PARTITION BY make ORDER BY model_year)
