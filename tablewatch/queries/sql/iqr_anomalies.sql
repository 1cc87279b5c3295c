WITH stats AS ${saved_statistics}
SELECT profile_id, dataset, table_name, column_name, severity, p25 - 1.5 * (p75 - p25) AS lower_fence, metric_value,
       threshold, description
FROM ${column_findings} JOIN stats USING (part, column_name) WHERE detector = 2
