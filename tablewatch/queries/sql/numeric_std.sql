SELECT table_name, column_name, std FROM ${watched_statistics} WHERE mean IS NOT NULL
