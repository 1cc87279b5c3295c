WITH fresh AS (
    SELECT profile_id, dataset, table_name, [field.column_name FOR field IN schema_fields] AS names FROM saved_profiles
    QUALIFY profiled_at = max(profiled_at) OVER (PARTITION BY dataset, table_name ORDER BY profile_id)
),
pairs AS (
    SELECT *, lag(profile_id) OVER arrival AS baseline_id, lag(names) OVER arrival AS baseline_names
    FROM fresh WINDOW arrival AS (PARTITION BY dataset, table_name ORDER BY profile_id)
)
SELECT profile_id, baseline_id, dataset, table_name, column_name, change_kind, severity FROM ${name_changes}
