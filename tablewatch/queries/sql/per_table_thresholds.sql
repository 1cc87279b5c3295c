WITH own AS (
    SELECT dataset, table_name, IF(isnan(null_warning), NULL, null_warning) AS warning,
           IF(isnan(null_critical), NULL, null_critical) AS critical
    FROM monitors
)
SELECT profile_id, dataset, table_name, column_name,
       CASE WHEN null_rate >= coalesce(critical, 0.2) THEN 'critical'
            WHEN null_rate >= coalesce(warning, 0.05) THEN 'medium' END AS severity,
       null_rate AS metric_value,
       IF(severity = 'critical', coalesce(critical, 0.2), coalesce(warning, 0.05)) AS threshold,
       IF(severity = 'critical', critical, warning) IS NOT NULL AS is_custom
FROM ${saved_statistics} LEFT JOIN own USING (dataset, table_name) WHERE severity IS NOT NULL
