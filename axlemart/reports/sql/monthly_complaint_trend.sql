WITH counts AS (
    SELECT make, date_trunc('month', date_received)::DATE AS month_start, count(DISTINCT complaint_id) AS n
    FROM stage_complaint_details
    WHERE COLUMNS(['make', 'complaint_id', 'date_received']) IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT make, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counts
    GROUP BY make
)
SELECT make, month_start, coalesce(n, 0) AS complaints,
       sum(coalesce(n, 0)) OVER (by_month ROWS 11 PRECEDING)::BIGINT AS trailing_12,
       lag(coalesce(n, 0), 12) OVER by_month AS year_ago
FROM calendar LEFT JOIN counts USING (make, month_start)
WINDOW by_month AS (PARTITION BY make ORDER BY month_start)
