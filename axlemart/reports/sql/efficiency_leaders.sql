SELECT model_year, fuel_type,
       row_number() OVER (PARTITION BY model_year, fuel_type ORDER BY avg(comb08) DESC, make, model)::INT
           AS mpg_rank,
       make, model, avg(comb08) AS avg_combined_mpg
FROM stage_fuel_economy
WHERE COLUMNS(['make', 'model', 'model_year', 'fuel_type', 'comb08']) IS NOT NULL
GROUP BY model_year, fuel_type, make, model
QUALIFY mpg_rank <= 5
