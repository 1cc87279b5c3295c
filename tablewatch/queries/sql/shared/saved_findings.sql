WITH stats AS ${saved_statistics}, pairs AS ${profile_pairs}, daily AS ${loaded_days},
runs AS (SELECT profile_id, [dataset, table_name] AS part, CAST(profiled_at AS DATE) - 1 AS dt FROM saved_profiles),
asked AS (SELECT DISTINCT part, dt, 7 AS lookback_days FROM runs),
found AS (
    SELECT * RENAME (part AS profile_id) FROM ${column_findings}
    UNION ALL BY NAME SELECT * EXCLUDE part FROM ${volume_findings} JOIN runs USING (part, dt)
    UNION ALL BY NAME
    SELECT profile_id, detector, ordinal, 'schema_change' AS anomaly_type, column_name, severity,
           column_name || ' was ' || change_kind || ' after the previous profile.' AS description
    FROM ${name_changes}
)
SELECT *, CAST(row_number() OVER (PARTITION BY profile_id ORDER BY detector, ordinal) AS INTEGER) AS seq FROM found
