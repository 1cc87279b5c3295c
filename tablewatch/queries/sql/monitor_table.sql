WITH found AS (
    SELECT *, CAST(row_number() OVER (ORDER BY detector, ordinal) AS INTEGER) AS seq
    FROM ${watched_findings} WHERE part = 'shop_orders'
),
reports AS (
    SELECT 'ecommerce' AS dataset, 'shop_orders' AS table_name, count(*) AS anomalies_found,
           count(*) FILTER (severity = 'critical') AS critical_count,
           list({'desc': description, 'severity': severity} ORDER BY seq) AS entries
    FROM found
)
SELECT 'ecommerce.shop_orders' AS full_name, 'qc_20250401_063000' AS run_id,
       TIMESTAMPTZ '2025-04-01 06:30:00+00' AS profiled_at, anomalies_found, critical_count,
       IF(anomalies_found = 0, '', concat_ws(',', 'audit',
          (SELECT string_agg(channel, ',' ORDER BY channel) FROM ${channels} WHERE dataset = 'ecommerce')))
           AS alert_channels,
       IF(anomalies_found = 0, 'ecommerce.shop_orders passed every check.', explanation) AS explanation,
       coalesce(seq, 0) AS seq, anomaly_type, column_name, severity, description
FROM ${explained} LEFT JOIN found ON part = table_name
