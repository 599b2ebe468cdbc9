SELECT * EXCLUDE (injuries, deaths),
       ifnull(try_cast(regexp_extract(
           regexp_replace(COLUMNS('injuries|deaths'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
           '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$') AS DOUBLE), 0) AS '\0'
FROM select_existing
