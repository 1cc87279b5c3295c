WITH source AS (SELECT CAST(created_at AS DATE) AS part, * FROM shop_orders),
cells AS ${cells}, exact AS ${statistics}, stats AS ${rounded}, daily AS ${watched_days},
asked AS (SELECT 'shop_orders' AS part, dt, 7 AS lookback_days FROM ${quarter}),
found AS (SELECT * RENAME (part AS dt) FROM ${column_findings} UNION ALL BY NAME FROM ${volume_findings})
SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY detector, ordinal) AS INTEGER) AS seq,
       anomaly_type, column_name, severity, rows_on_day AS row_count
FROM found JOIN ${volumes} USING (dt)
