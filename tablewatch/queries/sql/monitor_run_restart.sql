SELECT dataset, table_name, 'qc_20250401_063000' AS run_id, channel, CAST(1 AS BIGINT) AS copies
FROM ${watched}
JOIN (SELECT dataset, channel FROM ${channels} UNION SELECT dataset, 'audit' FROM ${watched}) USING (dataset)
WHERE table_name IN (SELECT part FROM ${watched_findings})
