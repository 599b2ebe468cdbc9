-- Ratings after generic cleaning, before their own rules.
SELECT DISTINCT id, cylinders, if(isnan(displ), NULL, displ) AS displ, if(isnan(co2), NULL, co2) AS co2,
       nullif(nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (id, cylinders, displ, co2)),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''), 'nan'), 'None') AS '\0'
FROM fuel_economy
