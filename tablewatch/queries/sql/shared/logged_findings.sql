SELECT dataset, table_name, run_id, created_at, CAST(created_at AS DATE) AS dt, entry.type AS anomaly_type,
       entry.col AS column_name, entry.severity AS severity
FROM (SELECT *, unnest(entries) AS entry FROM ${parsed_records})
