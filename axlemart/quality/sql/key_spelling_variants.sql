WITH spellings AS (
    SELECT column_name AS key_name, value AS spelling, count(*) AS n,
           upper(replace(regexp_replace(value, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
               'ß', 'SS')) AS key_value
    FROM raw_cells
    WHERE column_name IN ('make', 'model', 'state', 'city')
    GROUP BY ALL
)
SELECT key_name, key_value, count(*) AS spelling_count, sum(n)::BIGINT AS row_count,
       first(spelling ORDER BY n DESC, spelling) AS top_spelling
FROM spellings
WHERE key_value NOT IN ('', 'NAN', 'NONE')
GROUP BY ALL
HAVING count(*) > 1
