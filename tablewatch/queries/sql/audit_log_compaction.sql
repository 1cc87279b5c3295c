SELECT dataset, CAST(date_trunc('month', created_at) AS DATE) AS month_start, CAST(sum(copies) AS BIGINT) AS rows_before,
       count(*) AS rows_after, count(DISTINCT table_name) AS table_count,
       CAST(sum(anomaly_count) AS BIGINT) AS anomaly_total, CAST(sum(critical_count) AS BIGINT) AS critical_total,
       CAST(sum(length(anomaly_details || llm_explanation)) AS BIGINT) AS text_length
FROM ${parsed_records} GROUP BY ALL
