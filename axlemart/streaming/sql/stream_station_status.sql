SELECT state, fuel_type, status_code, count(*) AS station_count, max(updated_at) AS last_updated_at
FROM (
    SELECT DISTINCT ON (id) *
    FROM station_versions
    WHERE fetched_at IS NOT NULL
    ORDER BY id, updated_at DESC, fetched_at DESC
)
GROUP BY ALL
