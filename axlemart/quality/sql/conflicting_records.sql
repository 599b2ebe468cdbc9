WITH cells AS (
    SELECT record_id, unnest(json_keys(record)) AS name, generate_subscripts(json_keys(record), 1) AS ordinal,
           unnest(record ->> '$.*') AS value
    FROM (SELECT record_id, to_json(c) AS record FROM clean_complaints c)
), per_column AS (
    SELECT record_id, name, ordinal, count(*) AS version_count, count(DISTINCT [value]) > 1 AS differs,
           count(DISTINCT [upper(replace(value, 'ß', 'SS'))]) = 1 AS same_in_upper_case
    FROM cells
    GROUP BY ALL
)
SELECT record_id, version_count, string_agg(name, ',' ORDER BY ordinal) FILTER (differs) AS differing_columns,
       bool_and(same_in_upper_case) AS case_only
FROM per_column
WHERE version_count > 1
GROUP BY ALL
