WITH records AS (SELECT *, count(*) AS copies FROM dq_audit_log GROUP BY ALL),
documents AS (SELECT *, IF(json_valid(anomaly_details), anomaly_details, 'null') AS document FROM records)
SELECT * EXCLUDE document,
       CASE WHEN json_type(document) = 'ARRAY'
                 AND len([kind FOR kind IN json_type(document, '$[*]') IF kind <> 'OBJECT']) = 0
            THEN from_json(document, '[{"type": "VARCHAR", "col": "VARCHAR", "desc": "VARCHAR", "severity": "VARCHAR"}]')
       END AS entries
FROM documents
