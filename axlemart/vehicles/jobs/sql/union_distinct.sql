SELECT DISTINCT * FROM union_all
