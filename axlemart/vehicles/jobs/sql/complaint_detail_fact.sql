SELECT row_number() OVER (
           ORDER BY vehicle_key NULLS LAST, location_key NULLS LAST, component NULLS LAST,
                    date_received NULLS LAST, record_id, complaint_id NULLS LAST, injuries, deaths
       ) AS complaint_row_key,
       vehicle_key, location_key, component, date_received, record_id, complaint_id, injuries, deaths
FROM stage_complaint_details c
LEFT JOIN dim_vehicle USING (make, model, model_year)
LEFT JOIN dim_location d ON c.state = d.state AND c.city IS NOT DISTINCT FROM d.city
