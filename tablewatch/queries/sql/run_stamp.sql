SELECT profile_id, dataset, table_name, profiled_at, 'qc_' || strftime(profiled_at, '%Y%m%d_%H%M%S') AS run_id
FROM saved_profiles
