WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT DISTINCT struct_pack(dataset, table_name, anomaly_type, column_name, severity) AS finding, created_at
    FROM ${logged_findings}
),
notices AS (
    SELECT finding, min(created_at) AS notified_at FROM sightings GROUP BY finding
    UNION ALL
    SELECT finding, min(created_at) FROM notices JOIN sightings USING (finding)
    WHERE created_at >= notified_at + INTERVAL 72 HOURS GROUP BY finding
)
SELECT finding.*, notified_at, suppressed_after
FROM (SELECT finding, notified_at, count(*) - 1 AS suppressed_after FROM notices JOIN sightings USING (finding)
      WHERE created_at >= notified_at AND created_at < notified_at + INTERVAL 72 HOURS GROUP BY ALL)
