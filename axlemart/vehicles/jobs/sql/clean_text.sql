-- Raw complaints, stripped and with placeholders as nulls.
SELECT record_id, complaint_id,
       nullif(nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (record_id, complaint_id)),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''), 'nan'), 'None') AS '\0'
FROM complaints
