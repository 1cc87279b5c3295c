WITH stats AS ${saved_statistics}
SELECT profile_id, dataset, table_name, CAST(row_number() OVER (PARTITION BY part ORDER BY ordinal) AS INTEGER) AS seq,
       column_name, severity, metric_value, threshold, description
FROM ${column_findings} JOIN saved_profiles ON part = profile_id WHERE detector = 1
