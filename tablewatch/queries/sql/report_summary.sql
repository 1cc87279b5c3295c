SELECT profile_id, dataset, table_name, run_id, count(*) FILTER (detector = 1) AS null_findings,
       count(*) FILTER (detector = 2) AS iqr_findings, count(*) FILTER (detector = 3) AS volume_findings,
       count(*) FILTER (detector > 3) AS schema_findings, count(detector) AS anomaly_count,
       count(*) FILTER (severity = 'critical') AS critical_count, count(detector) > 0 AS has_anomalies
FROM ${run_stamp} LEFT JOIN ${saved_findings} USING (profile_id) GROUP BY ALL
