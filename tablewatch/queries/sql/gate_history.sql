WITH latest AS (
    SELECT dataset, table_name, CAST(created_at AS DATE) AS dt, last(critical_count ORDER BY created_at, run_id) AS critical
    FROM dq_audit_log GROUP BY ALL
),
days AS (
    SELECT dataset, dt, count(table_name) AS tables_with_findings, count(*) FILTER (critical > 0) AS failing_tables,
           CAST(coalesce(sum(critical), 0) AS BIGINT) AS critical_total, IF(critical_total > 0, 'failed', 'passed') AS verdict
    FROM (SELECT dataset, DATE '2025-01-01' + CAST(unnest(range(64)) AS INTEGER) AS dt
          FROM (SELECT DISTINCT dataset FROM dq_audit_log))
    LEFT JOIN latest USING (dataset, dt) GROUP BY dataset, dt
)
SELECT * EXCLUDE passes,
       CAST(count(*) FILTER (verdict = 'failed') OVER (PARTITION BY dataset, passes ORDER BY dt) AS INTEGER) AS failing_streak
FROM (SELECT *, count(*) FILTER (verdict = 'passed') OVER (PARTITION BY dataset ORDER BY dt) AS passes FROM days)
