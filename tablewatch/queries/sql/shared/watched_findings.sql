WITH exact AS ${watched_statistics}, stats AS ${rounded}, daily AS ${watched_days},
asked AS (SELECT table_name AS part, DATE '2025-03-31' AS dt, 7 AS lookback_days FROM ${watched})
FROM ${column_findings} UNION ALL BY NAME FROM ${volume_findings}
