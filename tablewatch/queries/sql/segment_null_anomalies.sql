WITH source AS (
    SELECT {'dt': CAST(created_at AS DATE), 'channel': sales_channel} AS part, * EXCLUDE (created_at, sales_channel)
    FROM shop_orders WHERE created_at IS NOT NULL
),
cells AS ${cells}
SELECT part.dt AS dt, part.channel AS sales_channel, column_name, row_count, null_rate,
       IF(null_rate >= 0.2, 'critical', 'medium') AS severity,
       sum(null_count) OVER whole_day / sum(row_count) OVER whole_day AS day_null_rate, day_null_rate < 0.05 AS is_hidden
FROM ${statistics} WINDOW whole_day AS (PARTITION BY part.dt, column_name) QUALIFY null_rate >= 0.05
