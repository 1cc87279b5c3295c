-- Leaves out dtype and top_values, whose spelling differs between engines.
WITH exact AS ${watched_statistics}
SELECT table_name, ordinal, column_name, row_count, null_rate, cardinality, mean, std, min_val, max_val, p25, p75
FROM ${rounded}
