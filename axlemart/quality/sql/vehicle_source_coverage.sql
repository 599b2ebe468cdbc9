SELECT make,
       count(*) FILTER (n IS NOT NULL AND rated) AS vehicles_in_both,
       count(*) FILTER (rated IS NULL) AS complaints_only,
       count(*) FILTER (n IS NULL) AS economy_only,
       coalesce(sum(n), 0)::BIGINT AS complaint_rows,
       coalesce(sum(n) FILTER (rated), 0) / sum(n) AS rated_share
FROM dim_vehicle
LEFT JOIN (SELECT make, model, model_year, count(*) AS n FROM stage_complaints GROUP BY ALL)
    USING (make, model, model_year)
LEFT JOIN (SELECT DISTINCT make, model, model_year, true AS rated FROM stage_fuel_economy)
    USING (make, model, model_year)
GROUP BY make
