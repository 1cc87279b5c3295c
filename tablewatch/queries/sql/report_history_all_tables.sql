SELECT dataset, table_name, CAST(row_number() OVER newest AS INTEGER) AS recency, run_id, created_at, anomaly_count,
       critical_count, anomaly_count - lead(anomaly_count) OVER newest AS anomaly_change, llm_explanation
FROM (SELECT DISTINCT * FROM dq_audit_log)
WINDOW newest AS (PARTITION BY dataset, table_name ORDER BY created_at DESC, run_id DESC) QUALIFY recency <= 10
