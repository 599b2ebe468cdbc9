SELECT make, year(date_received)::INT AS received_year,
       count(*) FILTER (delay >= 0) AS delay_count, count(*) FILTER (delay < 0) AS negative_count,
       avg(delay) FILTER (delay >= 0) AS mean_days,
       (list(delay ORDER BY delay) FILTER (delay >= 0))[(delay_count + 1) // 2]::INT AS median_days,
       (list(delay ORDER BY delay) FILTER (delay >= 0))[(9 * delay_count + 9) // 10]::INT AS p90_days
FROM (
    SELECT DISTINCT complaint_id, make, date_received, date_received - failure_date AS delay
    FROM stage_complaint_details
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1, 2
