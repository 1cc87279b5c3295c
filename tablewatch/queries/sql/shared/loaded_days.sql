SELECT [dataset, table_name] AS part, dt, sum(rows_added) AS row_count
FROM (SELECT DISTINCT * FROM table_loads) WHERE rows_added > 0 AND dt IS NOT NULL GROUP BY ALL
