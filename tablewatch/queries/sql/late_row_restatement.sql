WITH daily AS (
    SELECT CAST(q.dt AS VARCHAR) AS part, CAST(created_at AS DATE) AS dt, count(*) AS row_count
    FROM ${quarter} AS q JOIN shop_orders ON CAST(created_at AS DATE) BETWEEN q.dt - 7 AND q.dt
    WHERE loaded_at <= q.dt + INTERVAL '30 hours 30 minutes' GROUP BY 1, 2
    UNION ALL FROM ${watched_days}
),
asked AS (SELECT unnest([CAST(dt AS VARCHAR), 'shop_orders']) AS part, dt, 7 AS lookback_days FROM ${quarter}),
judged AS ${volumes}
SELECT dt, early.rows_on_day AS first_rows, early.verdict AS first_verdict, late.rows_on_day AS final_rows,
       late.verdict AS final_verdict, early.verdict <> late.verdict AS restated
FROM judged AS early JOIN judged AS late USING (dt) WHERE early.part <> 'shop_orders' AND late.part = 'shop_orders'
