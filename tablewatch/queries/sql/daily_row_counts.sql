SELECT part AS table_name, dt, CAST(row_number() OVER (PARTITION BY part ORDER BY dt) AS INTEGER) AS day_rank, row_count
FROM ${watched_days} WHERE dt >= DATE '2025-03-02'
