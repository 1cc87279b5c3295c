SELECT dataset, table_name, ordinal, column_name, type_family,
       IF(type_family = 'array', 'REPEATED', 'NULLABLE') AS field_mode, is_numeric, row_count
FROM ${row_count} JOIN ${columns} USING (table_name)
