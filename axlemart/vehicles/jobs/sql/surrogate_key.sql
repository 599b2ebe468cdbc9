SELECT row_number() OVER (
           ORDER BY make NULLS LAST, model NULLS LAST, model_year NULLS LAST, fuel_type NULLS LAST,
                    city08 NULLS LAST, highway08 NULLS LAST, comb08 NULLS LAST, co2 NULLS LAST,
                    fuelcost08 NULLS LAST
       ) AS rating_key, *
FROM stage_fuel_economy
