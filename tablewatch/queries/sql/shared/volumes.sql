-- For each of the caller's "asked" parts, days and lookbacks, the volume according to its "daily" counts.
SELECT a.part, a.dt, a.lookback_days,
       CAST(coalesce(sum(d.row_count) FILTER (d.dt = a.dt), 0) AS BIGINT) AS rows_on_day,
       CAST(count(*) FILTER (d.dt < a.dt) AS INTEGER) AS history_days,
       CAST(sum(d.row_count) FILTER (d.dt < a.dt) AS DOUBLE) / history_days AS mean_rows,
       IF(history_days >= 3, rows_on_day / mean_rows, NULL) AS ratio,
       CASE WHEN ratio IS NULL THEN 'skipped' WHEN ratio < 0.7 THEN 'drop' WHEN ratio > 2 THEN 'spike'
            ELSE 'steady' END AS verdict
FROM asked AS a
LEFT JOIN daily AS d ON a.part = d.part AND a.dt - d.dt BETWEEN 0 AND greatest(a.lookback_days, 0)
GROUP BY a.part, a.dt, a.lookback_days
