SELECT * EXCLUDE (complaint_fact_key) FROM fact_complaints
