WITH daily AS (
    SELECT [dataset, table_name] AS part, dt, sum(rows_added) AS row_count FROM (SELECT DISTINCT * FROM table_loads)
    WHERE rows_added > 0 AND loaded_at < dt + INTERVAL '30 hours 30 minutes' GROUP BY ALL
),
closed AS (
    SELECT generate_series(TIMESTAMPTZ '2025-01-01', max(loaded_at) - INTERVAL '30 hours 30 minutes', INTERVAL 1 DAY)
    FROM table_loads
),
asked AS (
    SELECT part, CAST(unnest((FROM closed)) AS DATE) AS dt, 7 AS lookback_days FROM (SELECT DISTINCT part FROM daily)
)
SELECT part[1] AS dataset, part[2] AS table_name, dt, rows_on_day AS row_count, mean_rows, ratio,
       IF(verdict = 'drop', 'critical', 'high') AS severity
FROM ${volumes} WHERE verdict IN ('drop', 'spike')
