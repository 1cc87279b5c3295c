WITH daily AS ${loaded_days},
asked AS (
    SELECT part, DATE '2025-01-01' + CAST(unnest(range(90)) AS INTEGER) AS dt, 7 AS lookback_days
    FROM (SELECT DISTINCT [dataset, table_name] AS part FROM table_loads)
)
SELECT part[1] AS dataset, part[2] AS table_name, dt, rows_on_day AS row_count, history_days, mean_rows, ratio, verdict
FROM ${volumes}
