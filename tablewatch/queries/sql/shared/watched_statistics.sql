WITH cells AS ${watched_cells}
SELECT table_name AS part, table_name, ordinal, column_name, is_numeric, coalesce(row_count, 0) AS row_count,
       coalesce(null_count, 0) AS null_count, null_rate, coalesce(cardinality, 0) AS cardinality,
       mean, std, min_val, max_val, p25, p75
FROM ${watched} JOIN ${columns} USING (table_name)
LEFT JOIN (SELECT * RENAME (part AS table_name) FROM ${statistics}) USING (table_name, ordinal, column_name)
