WITH messages AS (
    SELECT DISTINCT *, IF(critical_count > 0, 'red', 'yellow') AS marker, left(llm_explanation, 2900) AS excerpt,
           '[' || marker || '] Data quality: ' || dataset || '.' || table_name AS title,
           printf('Run %s has %d finding(s), %d of them critical.', run_id, anomaly_count, critical_count) AS counts
    FROM dq_audit_log JOIN ${channels} USING (dataset) WHERE anomaly_count > 0 AND channel = 'chat'
)
SELECT dataset, table_name, run_id, created_at, target, marker, excerpt,
       CAST(to_json({'text': title, 'blocks': [{'type': 'header', 'text': {'type': 'plain_text', 'text': title}},
                                               {'type': 'section', 'text': {'type': 'mrkdwn', 'text': counts}},
                                               {'type': 'section', 'text': {'type': 'mrkdwn', 'text': excerpt}}]})
            AS VARCHAR) AS payload
FROM messages
