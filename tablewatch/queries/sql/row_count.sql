SELECT 'ecommerce' AS dataset, 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'ecommerce', 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'ecommerce', 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'marketing', 'ad_campaigns', count(*) FROM ad_campaigns
