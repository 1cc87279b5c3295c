WITH pairs AS (
    SELECT table_name AS part, now.names, saved.names AS baseline_names
    FROM (SELECT table_name, list(column_name ORDER BY ordinal) AS names FROM ${columns} GROUP BY ALL) AS now
    JOIN ${watched} USING (table_name) JOIN ${profile_pairs} AS saved USING (dataset, table_name)
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY profiled_at DESC, profile_id DESC) = 1
),
found AS (
    FROM ${watched_findings}
    UNION ALL BY NAME
    SELECT part, detector, ordinal, 'schema_change' AS anomaly_type, column_name, severity,
           column_name || ' was ' || change_kind || ' after the previous profile.' AS description
    FROM ${name_changes}
)
SELECT part AS table_name, CAST(row_number() OVER (PARTITION BY part ORDER BY detector, ordinal) AS INTEGER) AS seq,
       anomaly_type, column_name, severity, metric_value, threshold, description
FROM found
