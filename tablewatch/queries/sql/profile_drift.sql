WITH stats AS ${saved_statistics}
SELECT p.profile_id, baseline_id, p.dataset, p.table_name, now.column_name,
       IF(earlier.std > 0, (now.mean - earlier.mean) / earlier.std, NULL) AS mean_shift,
       CAST(IF(len(now.top_values) > 0 AND len(earlier.top_values) > 0,
               len([v FOR v IN list_distinct(now.top_values) IF NOT list_contains(earlier.top_values, v)]), 0)
            AS INTEGER) AS new_top_values,
       now.null_rate, earlier.null_rate AS baseline_null_rate
FROM ${profile_pairs} AS p JOIN stats AS now ON now.profile_id = p.profile_id
JOIN stats AS earlier ON earlier.profile_id = baseline_id AND earlier.column_name = now.column_name
WHERE abs(mean_shift) > 3 OR new_top_values > 0
