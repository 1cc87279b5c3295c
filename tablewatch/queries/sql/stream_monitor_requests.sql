WITH matched AS (
    SELECT request_id, is_valid, null_rate_threshold, profile_id
    FROM (FROM ${monitor_request_validation}
          JOIN (SELECT DISTINCT request_id, received_at FROM monitor_requests) USING (request_id)) AS r
    ASOF LEFT JOIN (SELECT dataset, table_name, profiled_at, max(profile_id) AS profile_id
                    FROM saved_profiles GROUP BY ALL) AS p
    ON p.dataset = r.dataset AND p.table_name = r.table_name AND profiled_at <= received_at
)
SELECT request_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN profile_id IS NULL THEN 'no_profile' ELSE 'answered' END AS outcome,
       profile_id, IF(profile_id IS NULL, NULL, count(*) FILTER (null_rate >= 0.2)) AS critical_count,
       IF(profile_id IS NULL, NULL, count(*) FILTER (null_rate < 0.2 AND null_rate >= null_rate_threshold)) AS warning_count
FROM matched LEFT JOIN ${saved_statistics} USING (profile_id) GROUP BY request_id, is_valid, profile_id
