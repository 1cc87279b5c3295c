WITH versions AS (SELECT * EXCLUDE loaded_at, count(*) AS copies FROM shop_orders GROUP BY ALL),
days AS (
    SELECT CAST(created_at AS DATE) AS dt, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
           count(DISTINCT [order_id]) AS distinct_orders
    FROM versions WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT *, IF(count(*) OVER history >= 3, row_count / avg(row_count) OVER history, NULL) AS ratio,
       IF(count(*) OVER history >= 3, distinct_orders / avg(distinct_orders) OVER history, NULL) AS order_ratio,
       CASE WHEN ratio > 2 THEN IF(order_ratio > 2, 'growth', 'duplication') END AS cause
FROM days WINDOW history AS (ORDER BY dt RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
