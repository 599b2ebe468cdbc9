SELECT nullif(nullif(make, 'NAN'), 'NONE') AS make,
       nullif(nullif(model, 'NAN'), 'NONE') AS model,
       CASE WHEN year = floor(year) THEN try_cast(year AS BIGINT) END AS model_year,
       nullif(nullif(fueltype, 'NAN'), 'NONE') AS fuel_type,
       city08, highway08, comb08, co2, fuelcost08
FROM clean_fuel_economy
