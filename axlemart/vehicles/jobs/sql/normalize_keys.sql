SELECT complaint_id, make, model, model_year, component, city, state, injuries, deaths
FROM (
    SELECT complaint_id, model_year, injuries, deaths,
           nullif(nullif(nullif(upper(replace(regexp_replace(COLUMNS('^(make|model|component|city|state)$'),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
               'ß', 'SS')), ''), 'NAN'), 'NONE') AS '\0'
    FROM complaints
)
