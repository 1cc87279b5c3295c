WITH stats AS ${saved_statistics}
SELECT profile_id, dataset, table_name, profiled_at, 'qc_' || strftime(profiled_at, '%Y%m%d_%H%M%S') AS run_id,
       count(part) AS anomaly_count, count(*) FILTER (severity = 'critical') AS critical_count,
       list({'type': anomaly_type, 'col': column_name, 'desc': description, 'severity': severity}
            ORDER BY detector, ordinal) FILTER (part IS NOT NULL) AS entries
FROM saved_profiles LEFT JOIN ${column_findings} ON part = profile_id GROUP BY ALL
