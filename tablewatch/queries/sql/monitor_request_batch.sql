WITH served AS (
    SELECT *, table_name AS part, CAST(received_at AS DATE) - 1 AS dt
    FROM ${monitor_request_validation} JOIN ${watched} USING (dataset, table_name)
    JOIN (SELECT DISTINCT request_id, received_at FROM monitor_requests) USING (request_id)
),
exact AS ${watched_statistics}, stats AS ${rounded}, daily AS ${watched_days},
asked AS (SELECT DISTINCT part, dt, lookback_days FROM served),
found AS (
    SELECT request_id, IF(null_rate >= 0.2, 'critical', 'medium') AS severity
    FROM served JOIN stats USING (part) WHERE null_rate >= least(0.2, null_rate_threshold)
    UNION ALL SELECT request_id, severity FROM served JOIN ${column_findings} USING (part) WHERE detector = 2
    UNION ALL SELECT request_id, severity FROM served JOIN ${volume_findings} USING (part, dt, lookback_days)
)
SELECT request_id, dataset || '.' || table_name AS full_name, 'qc_' || strftime(received_at, '%Y%m%d_%H%M%S') AS run_id,
       count(severity) AS anomaly_count, count(*) FILTER (severity = 'critical') AS critical_count
FROM served LEFT JOIN found USING (request_id) GROUP BY ALL
