-- The station list and its updates after generic cleaning. Rows of the list have no fetched_at.
SELECT DISTINCT id, if(isnan(longitude), NULL, longitude) AS longitude, network_id, updated_at, fetched_at,
       nullif(nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (id, longitude, network_id, updated_at, fetched_at)),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''), 'nan'), 'None') AS '\0'
FROM (
    SELECT * EXCLUDE (network) REPLACE (to_json(connectors)::VARCHAR AS connectors),
           network.id AS network_id, network.name AS network_name, network.site.code AS network_site_code
    FROM (SELECT * FROM fuel_stations UNION ALL BY NAME SELECT * FROM station_updates)
)
