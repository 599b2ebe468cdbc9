SELECT * FROM stage_fuel_economy WHERE make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL
