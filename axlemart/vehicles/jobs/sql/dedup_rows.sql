SELECT DISTINCT * FROM complaints
