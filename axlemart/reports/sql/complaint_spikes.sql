WITH counts AS (
    SELECT make, model, component, date_trunc('month', date_received)::DATE AS month_start,
           count(DISTINCT complaint_id) AS complaints
    FROM stage_complaint_details
    WHERE COLUMNS(['make', 'model', 'component', 'complaint_id', 'date_received']) IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, coalesce(sum(b.complaints), 0) / 12 AS baseline
FROM counts c
LEFT JOIN counts b ON c.make = b.make AND c.model = b.model AND c.component = b.component
    AND date_diff('month', b.month_start, c.month_start) BETWEEN 1 AND 12
WHERE c.complaints >= 5 AND c.month_start >= (SELECT min(month_start) FROM counts) + INTERVAL 12 MONTH
GROUP BY ALL
HAVING 4 * c.complaints > coalesce(sum(b.complaints), 0)
