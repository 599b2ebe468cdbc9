SELECT 'complaints' AS table_name,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complaints)) AS duplicate_rows
FROM complaints
UNION ALL
SELECT 'fuel_economy', count(*) - (
    SELECT count(*)
    FROM (
        SELECT DISTINCT * REPLACE (if(isnan(displ), NULL, displ) AS displ, if(isnan(co2), NULL, co2) AS co2)
        FROM fuel_economy
    )
)
FROM fuel_economy
UNION ALL
SELECT 'fuel_stations', count(*) - (
    SELECT count(*)
    FROM (SELECT DISTINCT * REPLACE (if(isnan(longitude), NULL, longitude) AS longitude) FROM flatten_nested)
)
FROM fuel_stations
