WITH reports AS (FROM ${parsed_records} WHERE len(entries) > 0)
SELECT dataset, table_name, run_id, created_at, CAST(len(critical) AS INTEGER) AS critical_items,
       CAST(len(other) AS INTEGER) AS other_items,
       IF(len(critical) > 0, array_to_string(critical, E'\n'), NULL) AS critical_list,
       IF(len(other) > 0, array_to_string(other, E'\n'), NULL) AS other_list, explanation
FROM ${explained}
