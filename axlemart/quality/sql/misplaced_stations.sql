WITH positions AS (
    SELECT DISTINCT id, state, city, latitude, longitude, abs(latitude) <= 90 AND abs(longitude) <= 180 AS valid
    FROM station_versions
    WHERE fetched_at IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), towns AS (
    SELECT state, city, radians(median(latitude)) AS north, radians(median(longitude)) AS east
    FROM positions
    WHERE valid
    GROUP BY ALL
    HAVING count(*) >= 3
), judged AS (
    -- Within 100 km, by the spherical law of cosines.
    SELECT *,
           CASE WHEN valid THEN cos(100 / 6371) <= sin(north) * sin(radians(latitude))
               + cos(north) * cos(radians(latitude)) * cos(east - radians(longitude)) END AS in_town,
           CASE WHEN abs(longitude) <= 90 AND abs(latitude) <= 180
                THEN cos(100 / 6371) <= sin(north) * sin(radians(longitude))
               + cos(north) * cos(radians(longitude)) * cos(east - radians(latitude)) END AS in_town_if_swapped
    FROM positions LEFT JOIN towns USING (state, city)
)
SELECT id, state, city, latitude, longitude,
       CASE WHEN in_town THEN NULL
            WHEN in_town_if_swapped THEN 'swapped'
            WHEN NOT valid THEN 'out_of_range'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN NOT in_town THEN 'far_from_town' END AS problem
FROM judged
WHERE problem IS NOT NULL
