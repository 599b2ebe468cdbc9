SELECT * FROM stage_complaints LEFT JOIN dim_vehicle USING (make, model, model_year)
