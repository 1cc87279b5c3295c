WITH gaps AS (
    SELECT part, dt, dt - lag(dt) OVER (PARTITION BY part ORDER BY dt) AS gap
    FROM ${loaded_days} WHERE dt <= DATE '2025-03-31'
)
SELECT dataset, table_name, max(dt) AS last_dt, CAST(DATE '2025-03-31' - max(dt) AS INTEGER) AS silent_days,
       CAST(max(gap) AS INTEGER) AS longest_gap, longest_gap IS NULL OR silent_days >= longest_gap AS is_overdue
FROM monitors LEFT JOIN gaps ON part = [dataset, table_name]
GROUP BY dataset, table_name HAVING max(dt) IS DISTINCT FROM DATE '2025-03-31'
