SELECT table_name, column_name, ordinal, is_numeric, mean IS NOT NULL AS has_statistics FROM ${watched_statistics}
