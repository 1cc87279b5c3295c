-- The null-rate and outlier rules on the caller's "stats".
SELECT part, 1 AS detector, ordinal, 'null_rate' AS anomaly_type, column_name,
       IF(null_rate >= 0.2, 'critical', 'medium') AS severity, null_rate AS metric_value,
       CAST(IF(null_rate >= 0.2, 0.2, 0.05) AS DOUBLE) AS threshold,
       printf('%s is missing in %.1f%% of rows; the limit is %.0f%%.', column_name, null_rate * 100, threshold * 100)
           AS description
FROM stats WHERE null_rate >= 0.05
UNION ALL
SELECT part, 2, ordinal, 'iqr_outlier', column_name, 'low', max_val, upper_fence,
       printf('%s has values beyond its fences, %.2f and %.2f.', column_name, lower_fence, upper_fence)
FROM (SELECT *, p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence FROM stats)
WHERE mean + min_val + max_val IS NOT NULL AND std <> 0 AND (min_val < lower_fence OR max_val > upper_fence)
