SELECT *, [field.column_name FOR field IN schema_fields] AS names,
       lag([field.column_name FOR field IN schema_fields]) OVER by_time AS baseline_names,
       lag(profile_id) OVER by_time AS baseline_id, lag(profiled_at) OVER by_time AS baseline_at,
       lag(row_count) OVER by_time AS baseline_rows
FROM saved_profiles WINDOW by_time AS (PARTITION BY dataset, table_name ORDER BY profiled_at, profile_id)
