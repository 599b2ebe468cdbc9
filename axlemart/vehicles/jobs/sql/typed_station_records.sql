SELECT id,
       upper(replace(COLUMNS('^(station_name|fuel_type_code|city|state|status_code|access_code)$'),
           'ß', 'SS')) AS '\0',
       try_cast(regexp_extract(latitude,
               '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$') AS DOUBLE) AS latitude,
       longitude, connectors, network_id, network_name, network_site_code, open_date, updated_at, fetched_at
FROM distinct_station_records
