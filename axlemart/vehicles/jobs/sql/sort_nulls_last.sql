SELECT * FROM union_distinct ORDER BY ALL NULLS LAST
