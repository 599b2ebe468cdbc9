SELECT id, make, model, year, fueltype, trany, drive, vclass, cylinders, displ,
       city08, highway08, comb08, co2, fuelcost08
FROM (
    SELECT * EXCLUDE (make, model, fueltype, trany, drive),
           upper(replace(regexp_replace(COLUMNS('^(make|model|fueltype|trany|drive)$'),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), 'ß', 'SS')) AS '\0'
    FROM fuel_economy
)
