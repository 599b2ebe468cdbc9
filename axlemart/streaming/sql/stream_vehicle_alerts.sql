WITH receipts AS (
    SELECT make, model, model_year, component, complaint_id, min(date_received) AS received
    FROM stage_complaint_details
    WHERE COLUMNS(['make', 'model', 'model_year', 'component', 'complaint_id', 'date_received']) IS NOT NULL
    GROUP BY ALL
), windows AS (
    SELECT *, count(*) OVER (
        PARTITION BY make, model, model_year, component ORDER BY received RANGE INTERVAL 29 DAY PRECEDING
    ) AS recent
    FROM receipts
)
SELECT make, model, model_year, component, min(received) AS alert_date,
       arg_min(recent, received) AS window_complaints
FROM windows
WHERE recent >= 5
GROUP BY ALL
