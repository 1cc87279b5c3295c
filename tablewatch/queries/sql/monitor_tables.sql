SELECT dataset || '.' || table_name AS full_name, 'qc_20250401_063000' AS run_id, count(part) AS anomaly_count,
       count(*) FILTER (severity = 'critical') AS critical_count, count(part) > 0 AS audited
FROM ${watched} LEFT JOIN ${watched_findings} ON part = table_name GROUP BY dataset, table_name
