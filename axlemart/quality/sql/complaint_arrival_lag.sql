SELECT month_start, count(*) AS row_count,
       count(*) FILTER (days <= 7) / count(*) AS within_7_days,
       count(*) FILTER (days <= 30) / count(*) AS within_30_days,
       count(*) FILTER (days <= 180) / count(*) AS within_180_days,
       max(days)::INT AS longest_lag_days
FROM (
    SELECT date_trunc('month', date_received)::DATE AS month_start, date_added - date_received AS days
    FROM stage_complaint_details
)
WHERE days IS NOT NULL
GROUP BY month_start
