SELECT table_name, missing_rank, column_name, missing_count FROM profile_layer WHERE missing_rank IS NOT NULL
