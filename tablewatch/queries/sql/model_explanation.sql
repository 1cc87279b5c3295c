SELECT dataset, table_name, run_id, created_at, IF(right(stamp, 1) IN ('', '0', '5'), 'fallback', 'model') AS origin,
       IF(origin = 'model', 'reviewed ' || stamp, NULL) AS reply, coalesce(reply, explanation) AS explanation
FROM ${rule_based_explanation}
JOIN (SELECT *, regexp_extract(prompt, 'qc_[0-9]{8}_[0-9]{6}') AS stamp FROM ${explanation_prompt})
    USING (dataset, table_name, run_id, created_at)
