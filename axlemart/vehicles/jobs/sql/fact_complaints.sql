SELECT row_number() OVER (ORDER BY vehicle_key NULLS LAST, location_key NULLS LAST, component NULLS LAST)
           AS complaint_fact_key,
       vehicle_key, location_key, component,
       count(complaint_id) AS complaint_count, sum(injuries) AS total_injuries, sum(deaths) AS total_deaths
FROM lookup_composite_key c
LEFT JOIN dim_location d ON c.state = d.state AND c.city IS NOT DISTINCT FROM d.city
GROUP BY vehicle_key, location_key, component
