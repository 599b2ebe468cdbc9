WITH states AS (
    SELECT DISTINCT ON (id, updated_at) id, updated_at AS valid_from, status_code, access_code
    FROM station_versions
    WHERE updated_at IS NOT NULL
    ORDER BY id, updated_at, fetched_at DESC NULLS LAST, status_code NULLS LAST, access_code NULLS LAST
), changes AS (
    SELECT *
    FROM states
    WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1
        OR status_code IS DISTINCT FROM lag(status_code) OVER in_time
        OR access_code IS DISTINCT FROM lag(access_code) OVER in_time
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       status_code, access_code, valid_to IS NULL AS is_current
FROM changes
