SELECT dataset, table_name, run_id, created_at, anomaly_count, critical_count, anomaly_details, appended
FROM (SELECT *, false AS appended FROM dq_audit_log
      UNION ALL BY NAME
      SELECT *, true AS appended FROM ${audit_record} ANTI JOIN dq_audit_log USING (dataset, table_name, run_id))
