WITH reports AS ${saved_reports}, stats AS ${saved_statistics},
affected AS (SELECT part, ordinal, column_name, bool_or(severity = 'critical') AS grave FROM ${column_findings} GROUP BY ALL)
SELECT profile_id, dataset, table_name, IF(anomaly_count = 0, 'all_clear', 'rules') AS origin,
       coalesce(string_agg(column_name, ',' ORDER BY ordinal) FILTER (grave), '') AS critical_columns,
       coalesce(string_agg(column_name, ',' ORDER BY ordinal) FILTER (NOT grave), '') AS warning_columns,
       IF(anomaly_count = 0, dataset || '.' || table_name || ' passed every check.', explanation) AS explanation
FROM ${explained} LEFT JOIN affected ON part = profile_id GROUP BY ALL
