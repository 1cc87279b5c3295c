SELECT part, dt, lookback_days, 3 AS detector, 1 AS ordinal, 'volume_drift' AS anomaly_type,
       IF(verdict = 'drop', 'critical', 'high') AS severity, ratio AS metric_value,
       CAST(IF(verdict = 'drop', 0.7, 2) AS DOUBLE) AS threshold, ${volume_sentence} AS description
FROM ${volumes} WHERE verdict IN ('drop', 'spike')
