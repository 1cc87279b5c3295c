(WITH source AS (SELECT 'shop_orders' AS part, * FROM shop_orders) FROM ${cells})
UNION ALL (WITH source AS (SELECT 'shop_customers' AS part, * FROM shop_customers) FROM ${cells})
UNION ALL (WITH source AS (SELECT 'shop_products' AS part, * FROM shop_products) FROM ${cells})
UNION ALL (WITH source AS (SELECT 'ad_campaigns' AS part, * FROM ad_campaigns) FROM ${cells})
