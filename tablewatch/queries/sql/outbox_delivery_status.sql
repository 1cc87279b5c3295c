WITH queued AS (
    SELECT dataset, table_name, run_id, channel, min(created_at) AS queued_at
    FROM dq_audit_log JOIN ${channels} USING (dataset) WHERE anomaly_count > 0 GROUP BY ALL
),
tried AS (
    SELECT dataset, table_name, run_id, channel, queued_at, count(receipt_id) AS attempts,
           count(*) FILTER (outcome IN ('failed', 'timeout')) AS failures,
           min(attempted_at) FILTER (outcome = 'sent') AS delivered_at,
           last(error_text ORDER BY attempted_at, receipt_id) FILTER (outcome IN ('failed', 'timeout')) AS last_error
    FROM queued LEFT JOIN (SELECT DISTINCT * FROM alert_receipts) USING (dataset, table_name, run_id, channel)
    GROUP BY ALL
)
SELECT dataset, table_name, run_id, channel, queued_at,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN failures > 0 THEN 'failed'
            WHEN attempts > 0 THEN 'unconfirmed' ELSE 'unsent' END AS status,
       attempts, failures, delivered_at, last_error
FROM tried
