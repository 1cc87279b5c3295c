-- From the caller's "weekly" values, each value's count in a week (n) and the week before (m), and the totals.
WITH counts AS (
    SELECT column_name, CAST(date_trunc('week', created_at) AS DATE) AS week_start, x, count(*) AS n
    FROM weekly WHERE created_at IS NOT NULL AND x IS NOT NULL GROUP BY ALL
)
SELECT column_name, week_start, x, coalesce(n, 0) AS n, coalesce(m, 0) AS m,
       CAST(sum(n) OVER whole_week AS BIGINT) AS n_total, CAST(sum(m) OVER whole_week AS BIGINT) AS m_total
FROM counts FULL JOIN (SELECT column_name, week_start + 7 AS week_start, x, n AS m FROM counts)
USING (column_name, week_start, x)
WINDOW whole_week AS (PARTITION BY column_name, week_start) QUALIFY n_total > 0 AND m_total > 0
