WITH daily AS ${loaded_days},
asked AS (
    SELECT [dataset, table_name] AS part, DATE '2025-03-31' AS dt, coalesce(lookback_days, 7) AS lookback_days
    FROM monitors
),
judged AS (
    SELECT dataset, table_name, v.* EXCLUDE verdict,
           CASE WHEN ratio IS NULL THEN 'skipped'
                WHEN ratio < 1 - IF(NOT isnan(drop_fraction), drop_fraction, 0.3) THEN 'drop'
                WHEN ratio > IF(NOT isnan(spike_ratio), spike_ratio, 2) THEN 'spike' ELSE 'steady' END AS verdict
    FROM monitors JOIN ${volumes} AS v ON part = [dataset, table_name]
)
SELECT dataset, table_name, rows_on_day AS current_rows, history_days, mean_rows, ratio, verdict,
       CASE verdict WHEN 'drop' THEN 'critical' WHEN 'spike' THEN 'high' END AS severity,
       ${volume_sentence} AS description
FROM judged
