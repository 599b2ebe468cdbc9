-- Every record of the station list and its updates, with text in key form.
SELECT id,
       nullif(nullif(COLUMNS('^(station_name|fuel_type|city|state|status_code|access_code)$'),
           'NAN'), 'NONE') AS '\0',
       latitude, longitude, updated_at, fetched_at
FROM (SELECT * RENAME (fuel_type_code AS fuel_type) FROM typed_station_records)
