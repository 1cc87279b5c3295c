SELECT part, CAST(created_at AS DATE) AS dt, count(*) AS row_count
FROM (SELECT 'shop_orders' AS part, created_at FROM shop_orders
      UNION ALL SELECT 'shop_customers', created_at FROM shop_customers
      UNION ALL SELECT 'shop_products', created_at FROM shop_products)
WHERE created_at IS NOT NULL GROUP BY ALL
