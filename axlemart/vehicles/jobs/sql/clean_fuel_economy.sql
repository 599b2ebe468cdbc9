SELECT id, make, model, year, fueltype, trany, drive, vclass, cylinders, displ,
       city08, highway08, comb08, co2, fuelcost08
FROM (
    SELECT id, vclass, cylinders, displ, co2,
           upper(replace(COLUMNS('^(make|model|fueltype|trany|drive)$'), 'ß', 'SS')) AS '\0',
           try_cast(regexp_extract(COLUMNS('^(year|.*08)$'),
               '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$') AS DOUBLE) AS '\0'
    FROM distinct_fuel_economy
)
WHERE comb08 IS NULL OR comb08 >= 0
