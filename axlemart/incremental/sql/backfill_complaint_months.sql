SELECT date_trunc('month', date_received)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (date_added >= DATE '2024-07-01') AS backfilled_rows,
       count(DISTINCT complaint_id) AS distinct_complaints
FROM stage_complaint_details
GROUP BY ALL
