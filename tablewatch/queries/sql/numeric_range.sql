SELECT table_name, column_name, min_val, max_val FROM ${watched_statistics} WHERE mean IS NOT NULL
