SELECT dataset, table_name, column_name, ordinal, profile_id, profiled_at, dtype, null_rate, cardinality, mean
FROM ${saved_statistics}
WHERE profile_id IN (SELECT last(profile_id ORDER BY profiled_at, profile_id) FROM saved_profiles
                     GROUP BY dataset, table_name)
