SELECT record_id, complaint_id, make, model, model_year, component, city, state,
       coalesce(injuries, 0) AS injuries, coalesce(deaths, 0) AS deaths,
       CASE WHEN length(vin) = 11 THEN vin END AS vin,
       CASE crash_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS crash,
       CASE fire_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS fire,
       failure_date, date_received, date_added,
       CASE WHEN isfinite(mileage) AND mileage >= 0 THEN mileage END AS mileage
FROM typed_complaints
