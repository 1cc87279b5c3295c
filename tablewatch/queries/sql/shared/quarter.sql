SELECT CAST(day AS DATE) AS dt FROM generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY) AS days(day)
