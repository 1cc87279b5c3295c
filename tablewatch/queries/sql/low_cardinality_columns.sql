SELECT table_name, column_name, cardinality, row_count - null_count AS value_count, cardinality = 1 AS is_constant
FROM ${watched_statistics} WHERE cardinality BETWEEN 1 AND 5
