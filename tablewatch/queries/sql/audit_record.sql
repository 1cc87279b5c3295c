WITH reports AS (FROM ${saved_reports} QUALIFY profile_id = min(profile_id) OVER (PARTITION BY dataset, table_name, run_id))
SELECT run_id, dataset, table_name, anomaly_count, critical_count, CAST(to_json(entries) AS VARCHAR) AS anomaly_details,
       explanation AS llm_explanation, profiled_at AS created_at
FROM ${explained} WHERE anomaly_count > 0
