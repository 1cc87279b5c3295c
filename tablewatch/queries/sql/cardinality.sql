SELECT table_name, column_name, cardinality FROM ${watched_statistics}
