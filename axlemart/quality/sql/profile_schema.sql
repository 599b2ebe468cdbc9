SELECT table_name, column_name, ordinal, data_type, filled_count FROM profile_layer
