SELECT make, model, model_year, component, count(complaint_id) AS complaint_count,
       sum(injuries) AS total_injuries, sum(deaths) AS total_deaths
FROM (
    SELECT DISTINCT ON (record_id) *
    FROM stage_complaint_details
    ORDER BY record_id, date_added DESC NULLS LAST, complaint_id NULLS LAST, make NULLS LAST, model NULLS LAST,
             model_year NULLS LAST, component NULLS LAST, injuries, deaths
)
GROUP BY ALL
