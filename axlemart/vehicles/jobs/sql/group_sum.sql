SELECT make, model, model_year, sum(injuries) AS total_injuries, sum(deaths) AS total_deaths
FROM stage_complaints
GROUP BY ALL
