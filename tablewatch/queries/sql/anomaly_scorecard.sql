WITH scoped AS (
    SELECT unnest(['table', 'dataset', 'all']) AS scope, unnest([f.dataset, f.dataset, NULL]) AS dataset,
           unnest([f.table_name, NULL, NULL]) AS table_name, (f.dataset, f.table_name, run_id, created_at) AS record,
           dt, anomaly_type, severity
    FROM ${logged_findings} AS f
)
SELECT scope, dataset, table_name, count(DISTINCT record) AS record_count, count(*) AS finding_count,
       count(*) FILTER (severity = 'critical') AS critical_findings, count(*) FILTER (severity = 'high') AS high_findings,
       count(*) FILTER (severity = 'medium') AS medium_findings, count(*) FILTER (severity = 'low') AS low_findings,
       count(DISTINCT dt) AS days_affected, first(anomaly_type ORDER BY n DESC, anomaly_type) AS top_type
FROM (SELECT *, count(anomaly_type) OVER (PARTITION BY scope, dataset, table_name, anomaly_type) AS n FROM scoped)
GROUP BY scope, dataset, table_name
