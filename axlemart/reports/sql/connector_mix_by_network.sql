WITH offers AS (
    SELECT id, nullif(nullif(nullif(upper(replace(regexp_replace(COLUMNS('network_name|connector'),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
               'ß', 'SS')), ''), 'NAN'), 'NONE') AS '\0'
    FROM (SELECT id, network.name AS network_name, unnest(connectors) AS connector FROM fuel_stations)
)
SELECT network_name, connector, count(DISTINCT id) AS station_count,
       count(DISTINCT id) / any_value(in_network) AS network_share
FROM (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY network_name) AS in_network
    FROM offers
    WHERE connector IS NOT NULL
)
GROUP BY ALL
