WITH seen AS (
    SELECT DISTINCT make, date_trunc('month', date_received)::DATE AS month_start, vin
    FROM stage_complaint_details
    WHERE COLUMNS(['make', 'vin', 'date_received']) IS NOT NULL
)
SELECT m.make, m.month_start, count(DISTINCT s.vin) AS vins
FROM (SELECT DISTINCT make, month_start FROM seen) m
JOIN seen s ON s.make = m.make AND date_diff('month', s.month_start, m.month_start) BETWEEN 0 AND 11
GROUP BY ALL
