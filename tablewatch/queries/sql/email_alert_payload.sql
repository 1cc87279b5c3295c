SELECT DISTINCT dataset, table_name, run_id, created_at, target AS recipient, dataset || '.' || table_name AS full_name,
       anomaly_count, printf('%s has %d data-quality finding(s)', full_name, anomaly_count) AS subject,
       run_id || E'\n\n' || llm_explanation AS body
FROM dq_audit_log JOIN ${channels} USING (dataset) WHERE anomaly_count > 0 AND channel = 'email'
