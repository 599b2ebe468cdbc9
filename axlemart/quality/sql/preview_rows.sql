SELECT * FROM complaints ORDER BY ALL NULLS LAST LIMIT 5
