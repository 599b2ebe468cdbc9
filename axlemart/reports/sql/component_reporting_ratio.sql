WITH counts AS (
    SELECT make, model, model_year, component, count(DISTINCT complaint_id) AS reports
    FROM stage_complaints
    WHERE COLUMNS(['make', 'model', 'model_year', 'component', 'complaint_id']) IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT *, sum(reports) OVER (PARTITION BY make, model, model_year)::BIGINT AS vehicle_reports,
           sum(reports) OVER (PARTITION BY component) AS of_component, sum(reports) OVER () AS of_all
    FROM counts
)
SELECT make, model, model_year, component, reports, vehicle_reports,
       (reports / vehicle_reports) / (nullif(of_component - reports, 0) / (of_all - vehicle_reports))
           AS reporting_ratio
FROM totals
WHERE reports >= 3
