SELECT 4 AS tables_checked, count(*) AS critical_total,
       coalesce(string_agg(DISTINCT part, ',' ORDER BY part), '') AS failing_tables,
       IF(count(*) > 0, 'failed', 'passed') AS verdict
FROM ${watched_findings} WHERE severity = 'critical'
