SELECT row_number() OVER (ORDER BY min(brought_by), make, model, model_year) AS vehicle_key,
       make, model, model_year, min(brought_by) AS load_number
FROM (
    SELECT make, model, model_year, 1 AS brought_by FROM stage_fuel_economy
    UNION ALL
    SELECT make, model, model_year, CASE WHEN date_added < DATE '2024-01-01' THEN 1 ELSE 2 END
    FROM stage_complaint_details
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY make, model, model_year
