SELECT c.*, rated_year, avg_combined_mpg
FROM (
    SELECT make, model, model_year, count(complaint_id) AS complaint_count
    FROM stage_complaints
    WHERE COLUMNS(['make', 'model', 'model_year']) IS NOT NULL
    GROUP BY ALL
) c
ASOF LEFT JOIN (
    SELECT make, model, model_year AS rated_year, avg(comb08) AS avg_combined_mpg
    FROM stage_fuel_economy
    WHERE comb08 IS NOT NULL
    GROUP BY ALL
) r ON c.make = r.make AND c.model = r.model AND c.model_year >= r.rated_year
