SELECT make, model, model_year FROM stage_complaints
UNION ALL
SELECT make, model, model_year FROM stage_fuel_economy
