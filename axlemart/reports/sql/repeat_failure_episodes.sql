WITH receipts AS (
    SELECT vin, component, complaint_id, min(date_received) AS received
    FROM stage_complaint_details
    WHERE COLUMNS(['vin', 'component', 'complaint_id', 'date_received']) IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, received - lag(received) OVER (PARTITION BY vin, component ORDER BY received) AS gap FROM receipts
), episodes AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY vin, component ORDER BY received) AS episode FROM gaps
)
SELECT vin, component, min(received) AS first_received, max(received) AS last_received, count(*) AS complaints
FROM episodes
GROUP BY vin, component, episode
HAVING count(*) >= 2
