SELECT make, model, model_year,
       row_number() OVER (vehicle ORDER BY count(*) DESC, component)::INT AS component_rank,
       component, count(*) AS complaint_count, count(*) / sum(count(*)) OVER vehicle AS complaint_share
FROM stage_complaints
WHERE COLUMNS(['make', 'model', 'model_year', 'component', 'complaint_id']) IS NOT NULL
GROUP BY make, model, model_year, component
WINDOW vehicle AS (PARTITION BY make, model, model_year)
QUALIFY component_rank <= 3
