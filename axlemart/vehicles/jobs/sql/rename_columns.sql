SELECT * RENAME (year AS model_year, fueltype AS fuel_type) FROM fuel_economy
