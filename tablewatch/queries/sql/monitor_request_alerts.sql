-- Without the explanation, whose wording is tested on its own.
WITH alerted AS (
    FROM ${monitor_request_batch} JOIN ${monitor_request_validation} USING (request_id) WHERE anomaly_count > 0
)
SELECT request_id, channel, target, anomaly_count, CAST(1 AS BIGINT) AS copies
FROM alerted JOIN ${channels} USING (dataset)
UNION ALL SELECT request_id, 'audit', project_id || '.' || dataset || '.dq_audit_log', anomaly_count, 1 FROM alerted
