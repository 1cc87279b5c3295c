WITH source AS (SELECT CAST(loaded_at AS DATE) AS part, * FROM shop_orders),
cells AS ${cells}, exact AS ${statistics}, stats AS ${rounded}
SELECT part AS load_dt, 'qc_' || strftime(part + 1, '%Y%m%d') || '_063000' AS run_id, row_count,
       count(severity) AS anomaly_count, count(*) FILTER (severity = 'critical') AS critical_count,
       least(count(severity), 1) AS audit_records
FROM (SELECT DISTINCT part, row_count FROM stats) LEFT JOIN ${column_findings} USING (part) GROUP BY part, row_count
