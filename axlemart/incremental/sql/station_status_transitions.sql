WITH starts AS (
    SELECT id, valid_from, status_code
    FROM station_history
    WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1 OR status_code IS DISTINCT FROM lag(status_code) OVER in_time
), steps AS (
    SELECT status_code, lead(status_code) OVER in_time AS next_status_code,
           date_sub('second', valid_from, lead(valid_from) OVER in_time) AS seconds
    FROM starts
    WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)
)
SELECT status_code, next_status_code, count(*) AS transitions, avg(seconds) / 86400 AS mean_days
FROM steps
WHERE seconds IS NOT NULL
GROUP BY ALL
