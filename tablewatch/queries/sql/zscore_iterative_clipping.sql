WITH RECURSIVE passes AS (
    SELECT sales_channel, column_name, count(x) AS value_count, 0 AS clips, list(x) AS kept
    FROM ${order_measures} WHERE x IS NOT NULL GROUP BY sales_channel, column_name
    UNION ALL
    SELECT sales_channel, column_name, value_count, clips + 1, [x FOR x IN kept IF abs(x - mean) <= 3 * std] AS inside
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes)
    WHERE clips < 20 AND std > 0 AND len(inside) < len(kept)
)
SELECT sales_channel, column_name, value_count, clips AS rounds, len(kept) AS kept_count, list_avg(kept) AS mean,
       list_stddev_samp(kept) AS std, list_min(kept) AS min_val, list_max(kept) AS max_val
FROM passes QUALIFY clips = max(clips) OVER (PARTITION BY sales_channel, column_name)
