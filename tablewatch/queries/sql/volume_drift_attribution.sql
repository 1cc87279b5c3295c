WITH daily AS ${watched_days}, asked AS (SELECT 'shop_orders' AS part, dt, 7 AS lookback_days FROM ${quarter})
SELECT dt, sales_channel, verdict, count(*) FILTER (day = dt) AS row_count,
       count(*) FILTER (day < dt) / history_days AS expected_rows, row_count - expected_rows AS difference
FROM ${volumes} JOIN (SELECT CAST(created_at AS DATE) AS day, sales_channel FROM shop_orders) ON day BETWEEN dt - 7 AND dt
WHERE verdict IN ('drop', 'spike') GROUP BY dt, sales_channel, verdict, history_days
