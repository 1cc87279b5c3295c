SELECT table_name, column_name, row_count - null_count AS value_count, null_count FROM ${watched_statistics}
