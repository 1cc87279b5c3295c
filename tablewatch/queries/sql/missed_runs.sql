WITH missed AS (
    SELECT dataset, table_name, dt,
           dt - CAST(row_number() OVER (PARTITION BY dataset, table_name ORDER BY dt) AS INTEGER) AS run
    FROM (SELECT dataset, table_name, DATE '2025-03-01' + CAST(unnest(range(31)) AS INTEGER) AS dt FROM monitors)
    ANTI JOIN (SELECT *, CAST(profiled_at AS DATE) AS dt FROM saved_profiles) USING (dataset, table_name, dt)
),
gaps AS (
    SELECT dataset, table_name, min(dt) AS first_dt, max(dt) AS last_dt, CAST(count(*) AS INTEGER) AS missed_days
    FROM missed GROUP BY dataset, table_name, run
)
SELECT *, last_dt = DATE '2025-03-31' AS is_open,
       (SELECT max(profiled_at) FROM saved_profiles AS p
        WHERE p.dataset = gaps.dataset AND p.table_name = gaps.table_name AND profiled_at < first_dt) AS last_profiled_at
FROM gaps
