SELECT id, make, model, year, fueltype, trany, drive, vclass, cylinders, displ,
       city08, highway08, comb08, if(isnan(co2), NULL, co2) AS co2, fuelcost08
FROM (
    SELECT * EXCLUDE (year, city08, highway08, comb08, fuelcost08),
           try_cast(regexp_extract(
               regexp_replace(COLUMNS('^(year|.*08)$'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
               '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$') AS DOUBLE) AS '\0'
    FROM fuel_economy
)
