WITH profiles AS (
    SELECT dataset, table_name, profiled_at, schema_fields,
           row_number() OVER (PARTITION BY dataset, table_name ORDER BY profiled_at, profile_id) AS n
    FROM saved_profiles
),
fields AS (SELECT dataset, table_name, profiled_at, n, unnest(schema_fields, max_depth := 2) FROM profiles),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY dataset, table_name, column_name, dtype, field_mode ORDER BY n) AS run
    FROM fields
),
versions AS (
    SELECT dataset, table_name, column_name, dtype, field_mode, run, min(profiled_at) AS valid_from,
           count(*) AS profile_count, max(n) + 1 AS n
    FROM islands GROUP BY ALL
)
SELECT dataset, table_name, column_name,
       CAST(row_number() OVER (PARTITION BY dataset, table_name, column_name ORDER BY n) AS INTEGER) AS version_no,
       v.dtype, v.field_mode, valid_from, p.profiled_at AS valid_to, profile_count,
       CASE WHEN p.profiled_at IS NULL THEN NULL WHEN f.profiled_at IS NULL THEN 'removed'
            WHEN f.dtype IS DISTINCT FROM v.dtype THEN 'type' ELSE 'mode' END AS ended_by
FROM versions AS v LEFT JOIN profiles AS p USING (dataset, table_name, n)
LEFT JOIN fields AS f USING (dataset, table_name, column_name, n)
