(WITH source AS (SELECT order_id AS id, * FROM shop_orders)
 SELECT 'shop_orders' AS table_name, 'order_id' AS key_column, * FROM ${key_counts})
UNION ALL (WITH source AS (SELECT customer_id AS id, * FROM shop_customers)
           SELECT 'shop_customers', 'customer_id', * FROM ${key_counts})
UNION ALL (WITH source AS (SELECT product_id AS id, * FROM shop_products)
           SELECT 'shop_products', 'product_id', * FROM ${key_counts})
UNION ALL (WITH source AS (SELECT campaign_id AS id, * FROM ad_campaigns)
           SELECT 'ad_campaigns', 'campaign_id', * FROM ${key_counts})
