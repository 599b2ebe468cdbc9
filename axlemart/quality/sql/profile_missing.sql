SELECT table_name, column_name, missing_count FROM profile_layer
