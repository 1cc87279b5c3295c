SELECT profile_id, dataset, table_name, column_name, null_rate,
       printf('%s is missing in %.1f%% of rows; at most 5%% may be.', column_name, null_rate * 100) AS message
FROM ${saved_statistics} WHERE null_rate > 0.05
