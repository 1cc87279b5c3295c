WITH trials AS (
    SELECT *, unnest([0.01, 0.05, 0.10, 0.20, 1.50, 2.00, 3.00]) AS candidate
    FROM (SELECT profile_id, dataset, table_name FROM saved_profiles)
    LEFT JOIN ${saved_statistics} USING (profile_id, dataset, table_name)
),
judged AS (
    SELECT *, CAST(candidate AS DOUBLE) AS k,
           IF(k < 1, null_rate >= k, mean + min_val + max_val IS NOT NULL AND std <> 0
                                     AND (min_val < p25 - k * (p75 - p25) OR max_val > p75 + k * (p75 - p25))) AS fires
    FROM trials
)
SELECT dataset, IF(k < 1, 'null_rate', 'iqr_outlier') AS anomaly_type, CAST(candidate AS DECIMAL(4, 2)) AS threshold,
       count(DISTINCT profile_id) AS run_count, count(*) FILTER (fires) AS finding_count,
       count(DISTINCT profile_id) FILTER (fires) AS alerted_runs,
       count(DISTINCT table_name) FILTER (fires) AS alerted_tables
FROM judged GROUP BY ALL
