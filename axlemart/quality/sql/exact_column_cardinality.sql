SELECT table_name, column_name, count(value) AS filled_count, count(DISTINCT value) AS distinct_count
FROM raw_cells
WHERE top_level AND data_type IN ('string', 'bigint')
GROUP BY ALL
