WITH counts AS (
    SELECT d.*, coalesce(c.n, 0)::BIGINT AS complaint_count, coalesce(s.n, 0)::BIGINT AS station_count,
           coalesce(s.n_open, 0)::BIGINT AS open_stations
    FROM dim_location d
    LEFT JOIN (SELECT location_key, sum(complaint_count) AS n FROM fact_complaints GROUP BY ALL) c
        USING (location_key)
    LEFT JOIN (
        SELECT location_key, sum(station_count) AS n, sum(station_count) FILTER (status_code = 'E') AS n_open
        FROM fact_fuel_stations
        GROUP BY ALL
    ) s USING (location_key)
)
SELECT *, complaint_count / nullif(sum(complaint_count) OVER (PARTITION BY state), 0) AS state_complaint_share,
       station_count / nullif(sum(station_count) OVER (PARTITION BY state), 0) AS state_station_share
FROM counts
