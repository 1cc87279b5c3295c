SELECT CAST(loaded_at AS DATE) AS load_dt, count(*) AS value_count, quantile_cont(delay, 0.5) AS median_seconds,
       quantile_cont(delay, 0.95) AS p95_seconds, quantile_cont(delay, 0.99) AS p99_seconds
FROM (SELECT loaded_at, (epoch_us(loaded_at) - epoch_us(created_at)) / 1e6 AS delay FROM shop_orders)
WHERE delay IS NOT NULL GROUP BY load_dt
