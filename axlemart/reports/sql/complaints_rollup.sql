SELECT (3 - grouping(make) - grouping(model) - grouping(model_year))::INT AS depth, make, model, model_year,
       count(complaint_id) AS complaint_count, count(DISTINCT complaint_id) AS distinct_complaints,
       coalesce(sum(injuries), 0) AS total_injuries, coalesce(sum(deaths), 0) AS total_deaths
FROM stage_complaints
GROUP BY ROLLUP (make, model, model_year)
