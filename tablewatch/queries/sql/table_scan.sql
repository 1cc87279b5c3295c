WITH lengths AS (SELECT part, column_name, sum(length(value_text)) AS total FROM ${watched_cells} GROUP BY ALL)
SELECT unnest(['catalog', 'json', 'csv']) AS source, column_name, row_count, null_count, cardinality,
       IF(type_family = 'string', CAST(coalesce(total, 0) AS BIGINT), NULL) AS total_length
FROM ${watched_statistics} JOIN ${columns} USING (table_name, column_name) LEFT JOIN lengths USING (part, column_name)
WHERE table_name = 'shop_orders'
