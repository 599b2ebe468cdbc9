-- Processed complaints with keys, numbers and dates parsed, and nothing filled in.
SELECT * REPLACE (CASE WHEN model_year = floor(model_year) THEN try_cast(model_year AS BIGINT) END AS model_year)
FROM (
    SELECT record_id, complaint_id, injuries AS injuries_text, deaths AS deaths_text,
           nullif(nullif(upper(replace(COLUMNS('^(make|model|component|city|state|vin|.*_flag)$'),
               'ß', 'SS')), 'NAN'), 'NONE') AS '\0',
           try_cast(regexp_extract(COLUMNS('^(model_year|injuries|deaths|mileage)$'),
               '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$') AS DOUBLE) AS '\0',
           try_cast(regexp_replace(regexp_extract(COLUMNS('.*date.*'), '^(19|20)\d{6}$'),
               '(....)(..)(..)', '\1-\2-\3') AS DATE) AS '\0'
    FROM clean_complaints
)
