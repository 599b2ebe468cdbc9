SELECT record_id, complaint_id,
       concat_ws(',',
           CASE WHEN complaint_id IS NULL THEN 'no_complaint_id' END,
           CASE WHEN make IS NULL OR model IS NULL OR model_year IS NULL THEN 'no_vehicle' END,
           CASE WHEN state IS NULL THEN 'no_location' END,
           CASE WHEN injuries_text IS NOT NULL AND injuries IS NULL THEN 'bad_injuries' END,
           CASE WHEN deaths_text IS NOT NULL AND deaths IS NULL THEN 'bad_deaths' END
       ) AS reasons
FROM typed_complaints
WHERE reasons != ''
