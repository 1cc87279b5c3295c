SELECT dataset, table_name, run_id, created_at, copies,
       CASE WHEN entries IS NULL THEN 'unreadable' WHEN found_anomalies = 0 THEN 'no_findings'
            WHEN found_anomalies <> anomaly_count THEN 'anomaly_count'
            WHEN found_critical <> critical_count THEN 'critical_count' END AS problem,
       found_anomalies, found_critical
FROM (SELECT *, len(entries) AS found_anomalies,
             len([entry FOR entry IN entries IF entry.severity = 'critical']) AS found_critical FROM ${parsed_records})
WHERE problem IS NOT NULL
