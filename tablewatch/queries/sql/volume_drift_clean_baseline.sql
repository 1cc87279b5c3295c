WITH RECURSIVE counts AS MATERIALIZED (SELECT dataset, table_name, dt, row_count FROM ${volume_drift_by_day}),
days AS (
    SELECT *, 0 AS history_days, CAST(NULL AS DOUBLE) AS mean_rows, 'skipped' AS verdict,
           [nullif(row_count, 0)] AS accepted
    FROM counts WHERE dt = DATE '2025-01-01'
    UNION ALL
    SELECT c.*, CAST(list_count(d.accepted) AS INTEGER) AS n, CAST(list_sum(d.accepted) AS DOUBLE) / n AS usual,
           CASE WHEN n < 3 THEN 'skipped' WHEN c.row_count / usual < 0.7 THEN 'drop'
                WHEN c.row_count / usual > 2 THEN 'spike' ELSE 'steady' END AS outcome,
           list_prepend(IF(outcome IN ('drop', 'spike'), NULL, nullif(c.row_count, 0)), d.accepted[:6])
    FROM days AS d JOIN counts AS c ON c.dataset = d.dataset AND c.table_name = d.table_name AND c.dt = d.dt + 1
)
SELECT * EXCLUDE accepted FROM days
