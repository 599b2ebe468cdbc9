SELECT date_trunc('week', date_received)::DATE AS week_start, component,
       count(DISTINCT complaint_id) AS complaints,
       count(DISTINCT complaint_id) FILTER (crash) AS crash_complaints,
       count(DISTINCT complaint_id) FILTER (injuries > 0 OR deaths > 0) AS harm_complaints
FROM stage_complaint_details
WHERE complaint_id IS NOT NULL AND date_received IS NOT NULL
GROUP BY ALL
