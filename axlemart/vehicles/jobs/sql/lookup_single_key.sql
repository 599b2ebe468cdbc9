SELECT * FROM stage_fuel_economy LEFT JOIN dim_fuel_type USING (fuel_type)
