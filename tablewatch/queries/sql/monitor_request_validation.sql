WITH requests AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN IF(json_type(body) = 'OBJECT', body, NULL) END AS body
    FROM monitor_requests
),
members AS (
    SELECT request_id, member.key AS name, IF(member.type = 'VARCHAR', member.value ->> '$', NULL) AS text,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN CAST(member.value ->> '$' AS DOUBLE) ELSE -1 END AS number
    FROM requests, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
),
fields AS (
    SELECT request_id, body, max(text) FILTER (name = 'project_id') AS project_id,
           max(text) FILTER (name = 'dataset') AS dataset, max(text) FILTER (name = 'table') AS table_name,
           coalesce(max(number) FILTER (name = 'lookback_days'), 7) AS days,
           coalesce(max(number) FILTER (name = 'null_rate_threshold'), 0.05) AS share
    FROM requests LEFT JOIN members USING (request_id) GROUP BY request_id, body
),
judged AS (
    SELECT *, CASE WHEN body IS NULL THEN 'body' WHEN project_id IS NULL THEN 'project_id'
                   WHEN dataset IS NULL THEN 'dataset' WHEN table_name IS NULL THEN 'table'
                   WHEN days NOT BETWEEN 1 AND 90 OR days <> floor(days) THEN 'lookback_days'
                   WHEN share NOT BETWEEN 0 AND 1 THEN 'null_rate_threshold' END AS first_error
    FROM fields
)
SELECT request_id, first_error IS NULL AS is_valid, first_error, IF(is_valid, project_id, NULL) AS project_id,
       IF(is_valid, dataset, NULL) AS dataset, IF(is_valid, table_name, NULL) AS table_name,
       CAST(IF(is_valid, days, NULL) AS INTEGER) AS lookback_days, IF(is_valid, share, NULL) AS null_rate_threshold
FROM judged
