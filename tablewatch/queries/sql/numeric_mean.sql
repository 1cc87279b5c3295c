SELECT table_name, column_name, mean FROM ${watched_statistics} WHERE mean IS NOT NULL
