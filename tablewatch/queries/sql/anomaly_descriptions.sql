SELECT profile_id, seq, anomaly_type, description FROM ${saved_findings}
