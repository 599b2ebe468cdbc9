SELECT row_number() OVER (ORDER BY make, model, model_year) AS vehicle_key, *
FROM union_distinct
WHERE COLUMNS(*) IS NOT NULL
