SELECT dt, column_name, count(*) AS row_count, count(*) - count(x) AS null_count, count(DISTINCT x) AS cardinality,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_val, max(x) AS max_val, max(loaded_at) AS last_loaded_at
FROM ${order_measures} WHERE dt IS NOT NULL GROUP BY dt, column_name
