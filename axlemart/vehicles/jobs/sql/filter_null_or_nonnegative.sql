SELECT * FROM coerce_numeric WHERE comb08 IS NULL OR comb08 >= 0
