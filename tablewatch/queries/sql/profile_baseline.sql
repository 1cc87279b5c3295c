SELECT profile_id, dataset, table_name, profiled_at, baseline_id, baseline_at,
       IF(len(baseline_names) = 0, '', array_to_string(baseline_names, ',')) AS previous_columns,
       row_count - baseline_rows AS row_growth
FROM ${profile_pairs}
