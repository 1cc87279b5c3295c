WITH source AS (
    SELECT time_bucket(INTERVAL 6 HOURS, loaded_at) - to_hours(unnest([0, 6, 12, 18])) AS part,
           customer_id, product_id, ship_region, amount, created_at
    FROM shop_orders
),
cells AS ${cells}
SELECT part AS window_start, part + INTERVAL 24 HOURS AS window_end, column_name, row_count, null_count, null_rate,
       IF(null_rate >= 0.2, 'critical', 'medium') AS severity
FROM ${statistics} WHERE null_rate >= 0.05
