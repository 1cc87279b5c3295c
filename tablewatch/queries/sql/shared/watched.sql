SELECT * FROM (VALUES ('ecommerce', 'shop_orders'), ('ecommerce', 'shop_customers'), ('ecommerce', 'shop_products'),
                      ('marketing', 'ad_campaigns')) AS names(dataset, table_name)
