WITH links AS (
    SELECT 'customer_id' AS column_name, customer_id AS id, id IN (SELECT customer_id FROM shop_customers) AS known
    FROM shop_orders
    UNION ALL SELECT 'product_id', product_id, product_id IN (SELECT product_id FROM shop_products) FROM shop_orders
    UNION ALL SELECT 'campaign_id', campaign_id, campaign_id IN (SELECT campaign_id FROM ad_campaigns) FROM shop_orders
)
SELECT column_name, parent_table, count(id) AS linked_rows, count(id) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT id) FILTER (known IS NOT TRUE) AS orphan_keys
FROM (VALUES ('customer_id', 'shop_customers'), ('product_id', 'shop_products'), ('campaign_id', 'ad_campaigns'))
     AS parents(column_name, parent_table)
LEFT JOIN links USING (column_name) GROUP BY ALL
