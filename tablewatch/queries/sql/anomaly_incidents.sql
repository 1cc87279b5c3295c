WITH listed AS (
    SELECT *, dt - CAST(dense_rank() OVER (PARTITION BY dataset, table_name, anomaly_type, column_name ORDER BY dt)
                        AS INTEGER) AS run
    FROM ${logged_findings}
)
SELECT dataset, table_name, anomaly_type, column_name,
       CAST(row_number() OVER (PARTITION BY dataset, table_name, anomaly_type, column_name ORDER BY run) AS INTEGER)
           AS incident_no,
       min(dt) AS first_dt, max(dt) AS last_dt, CAST(count(DISTINCT dt) AS INTEGER) AS day_count,
       count(DISTINCT (run_id, created_at)) AS record_count,
       arg_max(severity, list_position(['low', 'medium', 'high', 'critical'], severity)) AS worst_severity
FROM listed GROUP BY dataset, table_name, anomaly_type, column_name, run
