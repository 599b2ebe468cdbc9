SELECT row_number() OVER (ORDER BY location_key NULLS LAST, fuel_type_key NULLS LAST, status_code NULLS LAST)
           AS fuel_station_fact_key,
       location_key, fuel_type_key, status_code,
       count(station_name) AS station_count, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM lookup_null_safe LEFT JOIN dim_fuel_type USING (fuel_type)
GROUP BY location_key, fuel_type_key, status_code
