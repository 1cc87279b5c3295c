SELECT dataset, table_name, run_id, channel, target, created_at, anomaly_count, critical_count, payload
FROM (SELECT dataset, table_name, run_id, created_at, 'chat' AS channel, target,
             array_to_string(payload ->> '$.blocks[*].text.text', E'\n') AS payload FROM ${chat_alert_payload}
      UNION ALL
      SELECT dataset, table_name, run_id, created_at, 'email', recipient, subject || E'\n' || body
      FROM ${email_alert_payload})
JOIN (SELECT DISTINCT * FROM dq_audit_log) USING (dataset, table_name, run_id, created_at)
QUALIFY created_at = min(created_at) OVER (PARTITION BY dataset, table_name, run_id)
