SELECT CAST(created_at AS DATE) AS dt, count(*) AS row_count,
       count(*) FILTER (loaded_at > CAST(created_at AS DATE) + INTERVAL '30 hours 30 minutes') AS late_rows,
       max(loaded_at) AS last_loaded_at
FROM shop_orders WHERE created_at IS NOT NULL GROUP BY ALL
