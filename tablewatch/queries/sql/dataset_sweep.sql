WITH names AS (
    SELECT unnest(['region', 'nation', 'customer', 'supplier', 'part', 'orders', 'lineitem', 'events', 'documents',
                   'embeddings', 'pages', 'benchmark', 'labels', 'conversations']) AS table_name
),
cells AS (
    (WITH source AS (SELECT 'region' AS part, * FROM region) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'nation' AS part, * FROM nation) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'customer' AS part, * FROM customer) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'supplier' AS part, * FROM supplier) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'part' AS part, * FROM part) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'orders' AS part, * FROM orders) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'lineitem' AS part, * FROM lineitem) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'events' AS part, * FROM events) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'documents' AS part, * FROM documents) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'embeddings' AS part, * FROM embeddings) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'pages' AS part, * FROM pages) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'benchmark' AS part, * FROM benchmark) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'labels' AS part, * FROM labels) FROM ${cells})
    UNION ALL (WITH source AS (SELECT 'conversations' AS part, * FROM conversations) FROM ${cells})
),
exact AS ${statistics}, stats AS ${rounded},
judged AS (
    SELECT part AS table_name, column_name, row_count, null_count, cardinality,
           max(severity) FILTER (detector = 1) AS null_severity, bool_or(detector = 2) AS iqr_outlier
    FROM stats LEFT JOIN ${column_findings} USING (part, column_name) GROUP BY ALL
)
SELECT table_name, column_name, coalesce(row_count, 0) AS row_count, coalesce(null_count, 0) AS null_count,
       coalesce(cardinality, 0) AS cardinality, null_severity, coalesce(iqr_outlier, false) AS iqr_outlier
FROM names JOIN ${columns} USING (table_name) LEFT JOIN judged USING (table_name, column_name)
