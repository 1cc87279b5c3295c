WITH second AS ${watched_statistics},
first AS (
    WITH cutoff AS (SELECT TIMESTAMPTZ '2025-03-31 06:30:00+00' AS moment),
    shop_orders AS (FROM main.shop_orders ANTI JOIN cutoff ON created_at > moment),
    shop_customers AS (FROM main.shop_customers ANTI JOIN cutoff ON created_at > moment),
    shop_products AS (FROM main.shop_products ANTI JOIN cutoff ON created_at > moment)
    FROM ${watched_statistics}
),
exact AS (
    SELECT TIMESTAMPTZ '2025-03-31 06:30:00+00' AS profiled_at, * FROM first
    UNION ALL SELECT TIMESTAMPTZ '2025-04-01 06:30:00+00', * FROM second
),
profiles AS (
    SELECT table_name, profiled_at, profile_id, row_count, [each.column_name FOR each IN schema_fields] AS names,
           map([each.column_name FOR each IN column_stats], [each.cardinality FOR each IN column_stats]) AS counts
    FROM saved_profiles JOIN ${watched} USING (dataset, table_name)
    UNION ALL
    SELECT table_name, profiled_at, NULL, row_count, list(column_name), map_from_entries(list((column_name, cardinality)))
    FROM exact GROUP BY table_name, profiled_at, row_count
),
paired AS (
    SELECT table_name, profiled_at, names, lag(profiles) OVER history AS baseline FROM profiles
    WINDOW history AS (PARTITION BY table_name ORDER BY profiled_at, profile_id NULLS LAST) QUALIFY profile_id IS NULL
)
SELECT table_name, profiled_at, column_name, row_count, null_rate, cardinality,
       NOT list_contains(baseline.names, column_name) AS is_added,
       CAST(len([name FOR name IN baseline.names IF NOT list_contains(names, name)]) AS INTEGER) AS removed_columns,
       row_count - baseline.row_count AS row_growth, cardinality - baseline.counts[column_name] AS cardinality_change
FROM ${rounded} JOIN paired USING (table_name, profiled_at)
