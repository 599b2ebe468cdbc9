SELECT DISTINCT table_name, row_count, column_count FROM profile_layer
