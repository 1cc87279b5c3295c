SELECT sales_channel, column_name, count(*) AS row_count, (count(*) - count(x)) / count(*) AS null_rate, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_val, max(x) AS max_val,
       coalesce(std > 0 AND greatest(max_val - mean, mean - min_val) > 3 * std, false) AS zscore_alert
FROM ${order_measures} GROUP BY sales_channel, column_name
