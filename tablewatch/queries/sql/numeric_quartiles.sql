SELECT table_name, column_name, p25, p75 FROM ${watched_statistics} WHERE mean IS NOT NULL
