SELECT make, count(*) AS incident_count, count(*) FILTER (crash) AS crash_count,
       count(*) FILTER (fire) AS fire_count, sum(injuries) AS total_injuries, sum(deaths) AS total_deaths,
       count(*) FILTER (injuries > 0 OR deaths > 0) / count(*) AS harm_rate
FROM (
    SELECT make, complaint_id, max(injuries) AS injuries, max(deaths) AS deaths,
           bool_or(crash) AS crash, bool_or(fire) AS fire
    FROM stage_complaint_details
    WHERE complaint_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY make
