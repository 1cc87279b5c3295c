WITH cells AS ${order_measures},
fences AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std, round(quantile_cont(x, 0.25), 4) AS p25,
           round(quantile_cont(x, 0.75), 4) AS p75, round(p25 - 1.5 * (p75 - p25), 6) AS lower_fence,
           round(p75 + 1.5 * (p75 - p25), 6) AS upper_fence
    FROM cells GROUP BY column_name
)
SELECT order_id, loaded_at, column_name, x AS outlier_value, IF(x < lower_fence, 'below', 'above') AS side,
       IF(x < lower_fence, lower_fence, upper_fence) AS fence, (x - mean) / std AS zscore
FROM cells JOIN fences USING (column_name) WHERE x NOT BETWEEN lower_fence AND upper_fence
