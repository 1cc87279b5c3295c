WITH weekly AS ${order_measures},
medians AS (
    SELECT column_name, CAST(date_trunc('week', created_at) AS DATE) AS week_start, median(x) AS middle
    FROM weekly GROUP BY ALL
),
gaps AS (
    SELECT *, abs(sum(n) OVER rising / n_total - sum(m) OVER rising / m_total) AS gap
    FROM ${week_pairs} WINDOW rising AS (PARTITION BY column_name, week_start ORDER BY x)
)
SELECT column_name, week_start, n_total AS value_count, m_total AS baseline_count, now.middle AS median_value,
       earlier.middle AS baseline_median, max(gap) AS ks_distance
FROM gaps JOIN medians AS now USING (column_name, week_start)
JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM medians) AS earlier USING (column_name, week_start)
GROUP BY ALL
