SELECT CAST(row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS INTEGER) AS recency, run_id, anomaly_count,
       critical_count, llm_explanation, created_at
FROM dq_audit_log WHERE dataset = 'ecommerce' AND table_name = 'checkout_sessions' QUALIFY recency <= 10
