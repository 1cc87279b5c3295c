SELECT table_name, whole.row_count AS current_rows, CAST(count(*) AS INTEGER) AS history_days,
       avg(days.row_count) AS mean_rows, current_rows / mean_rows AS ratio,
       CASE WHEN ratio < 0.7 THEN 'critical' WHEN ratio > 2 THEN 'high' END AS severity
FROM ${row_count} AS whole JOIN ${watched_days} AS days ON part = table_name
WHERE dt >= DATE '2025-03-25' GROUP BY table_name, whole.row_count HAVING count(*) >= 3
