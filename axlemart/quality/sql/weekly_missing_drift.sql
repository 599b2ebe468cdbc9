WITH weekly AS (
    UNPIVOT (
        SELECT date_trunc('week', date_added)::DATE AS week_start, count(*) AS row_count,
               count(*) - count(COLUMNS('^(make|model|model_year|component|city|state|vin|mileage)$')) AS '\0'
        FROM stage_complaint_details
        WHERE date_added IS NOT NULL
        GROUP BY 1
    ) ON COLUMNS(* EXCLUDE (week_start, row_count)) INTO NAME column_name VALUE missing
)
SELECT w.week_start, w.column_name, w.row_count, w.missing / w.row_count AS missing_rate,
       sum(b.missing) / sum(b.row_count) AS baseline_rate,
       coalesce(10 * (w.missing * sum(b.row_count) - sum(b.missing) * w.row_count)
                > w.row_count * sum(b.row_count), false) AS drifted
FROM weekly w
LEFT JOIN weekly b ON w.column_name = b.column_name AND w.week_start - b.week_start BETWEEN 7 AND 56
GROUP BY w.week_start, w.column_name, w.row_count, w.missing
