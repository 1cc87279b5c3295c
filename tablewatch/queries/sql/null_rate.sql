SELECT table_name, column_name, null_rate FROM ${watched_statistics}
