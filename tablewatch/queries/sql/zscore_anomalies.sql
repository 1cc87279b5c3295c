SELECT profile_id, dataset, table_name, column_name, 'low' AS severity,
       IF(max_val - mean >= mean - min_val, max_val, min_val) AS extreme_value,
       greatest(max_val - mean, mean - min_val) / std AS metric_value, CAST(3 AS DOUBLE) AS threshold
FROM ${saved_statistics} WHERE std > 0 AND min_val + max_val IS NOT NULL AND metric_value > 3
