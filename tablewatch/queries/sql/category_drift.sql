WITH weekly AS (
    SELECT created_at, unnest(['sales_channel', 'ship_region', 'status', 'customer_id', 'product_id']) AS column_name,
           unnest([sales_channel, ship_region, status, CAST(customer_id AS VARCHAR), CAST(product_id AS VARCHAR)]) AS x
    FROM shop_orders
)
SELECT column_name, week_start, count(*) FILTER (n > 0) AS cardinality, count(*) FILTER (m = 0) AS new_values,
       count(*) FILTER (n = 0) AS vanished_values, fsum(abs(n / n_total - m / m_total)) / 2 AS share_shift
FROM ${week_pairs} GROUP BY ALL
