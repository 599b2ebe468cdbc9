-- One row per cell of the three raw tables, with its value as text. Each table also gets one row that is
-- not "present", so that an empty table still shows its columns.
WITH tagged AS (
    SELECT 'complaints' AS table_name, list_value(*COLUMNS(*)) AS cells
    FROM (
        SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM (SELECT * FROM complaints UNION ALL BY NAME SELECT true AS filler)
    )
    UNION ALL
    SELECT 'fuel_economy', list_value(*COLUMNS(*))
    FROM (
        SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM (SELECT * FROM fuel_economy UNION ALL BY NAME SELECT true AS filler)
    )
    UNION ALL
    SELECT 'fuel_stations', list_value(*COLUMNS(*))
    FROM (
        SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
        FROM (SELECT * FROM flatten_nested UNION ALL BY NAME SELECT true AS filler)
    )
)
SELECT table_name,
       CASE WHEN name LIKE 'network%' THEN replace(name, '_', '.') ELSE name END AS column_name,
       ordinal::INT AS ordinal,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
                 WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
       name NOT LIKE 'network%' AS top_level,
       present,
       CASE WHEN type != 'DOUBLE' OR text NOT LIKE '%nan' THEN text END AS value
FROM (
    SELECT table_name, cells[-1][3] IS NULL AS present, generate_subscripts(cells, 1) AS ordinal,
           unnest(cells)[1] AS name, unnest(cells)[2] AS type, unnest(cells)[3] AS text
    FROM tagged
)
WHERE name != 'filler'
