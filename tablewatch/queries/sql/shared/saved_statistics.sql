WITH entries AS (
    SELECT profile_id, dataset, table_name, profiled_at, unnest(column_stats, max_depth := 2),
           CAST(generate_subscripts(column_stats, 1) AS INTEGER) AS ordinal
    FROM saved_profiles
)
SELECT profile_id AS part, * EXCLUDE (null_rate, mean, std, min_val, max_val, p25, p75),
       nullif(COLUMNS(['null_rate', 'mean', 'std', 'min_val', 'max_val', 'p25', 'p75']), CAST('nan' AS DOUBLE))
FROM entries
