SELECT table_name, column_name,
       count(*) FILTER (present) - count(value) AS already_null, count(value) - count(result) AS nulled,
       count(*) FILTER (value != result) AS stripped, count(*) FILTER (value = result) AS unchanged,
       count(DISTINCT value) AS distinct_before, count(DISTINCT result) AS distinct_after
FROM (
    SELECT *, nullif(nullif(nullif(regexp_replace(value,
                  '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''), 'nan'), 'None') AS result
    FROM raw_cells
    WHERE top_level AND data_type = 'string'
)
GROUP BY ALL
