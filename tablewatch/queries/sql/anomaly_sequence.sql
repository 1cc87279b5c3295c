SELECT profile_id, seq, anomaly_type, column_name, severity, metric_value, threshold FROM ${saved_findings}
