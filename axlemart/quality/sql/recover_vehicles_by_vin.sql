WITH named AS (
    SELECT DISTINCT vin, make, model, model_year
    FROM stage_complaint_details
    WHERE COLUMNS(['vin', 'make', 'model', 'model_year']) IS NOT NULL
)
SELECT DISTINCT record_id, known.*
FROM stage_complaint_details c
JOIN (SELECT * FROM named QUALIFY count(*) OVER (PARTITION BY vin) = 1) known ON c.vin = known.vin
WHERE (c.make IS NULL OR c.model IS NULL OR c.model_year IS NULL)
  AND coalesce(c.make, known.make) = known.make
  AND coalesce(c.model, known.model) = known.model
  AND coalesce(c.model_year, known.model_year) = known.model_year
