WITH pairs AS ${profile_pairs}
SELECT profile_id, baseline_id, dataset, table_name,
       CAST(row_number() OVER (PARTITION BY profile_id ORDER BY detector, ordinal) AS INTEGER) AS seq,
       column_name, change_kind, severity
FROM ${name_changes}
