-- Leaves out top_values, whose spelling differs between engines.
SELECT column_name, null_rate, cardinality, mean, std, min_val, max_val, p25, p75
FROM ${watched_statistics} WHERE table_name = 'shop_orders'
