SELECT profile_id, dataset, table_name, channel, target, anomaly_count, true AS written
FROM ${saved_reports}
JOIN (FROM ${channels} UNION SELECT dataset, 'audit', dataset || '.dq_audit_log' FROM saved_profiles) USING (dataset)
WHERE anomaly_count > 0
