WITH fields(table_name, field_path, column_name) AS (
    VALUES ('shop_customers', 'address.city', 'city'), ('shop_customers', 'address.postcode', 'postcode'),
           ('shop_customers', 'address.storey', 'storey'), ('shop_products', 'box_size.width_cm', 'width_cm'),
           ('shop_products', 'box_size.height_cm', 'height_cm'), ('shop_products', 'box_size.depth_cm', 'depth_cm'),
           ('shop_products', 'tags[]', 'tag')
),
cells AS (
    (WITH source AS (SELECT 0 AS part, address.* FROM shop_customers) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 0 AS part, box_size.* FROM shop_products) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 0 AS part, unnest(tags) AS tag FROM shop_products) FROM ${cells})
)
SELECT table_name, field_path, coalesce(row_count, 0) AS slot_count, null_rate, coalesce(cardinality, 0) AS cardinality,
       min_val, max_val, mean,
       CASE WHEN null_rate >= 0.2 THEN 'critical' WHEN null_rate >= 0.05 THEN 'medium' END AS severity
FROM fields LEFT JOIN ${statistics} USING (column_name)
