WITH asked AS (
    SELECT dataset || '.' || table_name AS full_name, table_name AS part, DATE '2025-03-31' AS dt,
           coalesce(lookback_days, 7) AS lookback_days, coalesce(nullif(null_warning, 'NaN'), 0.05) AS null_warning,
           coalesce(nullif(null_critical, 'NaN'), 0.2) AS null_critical,
           coalesce(nullif(drop_fraction, 'NaN'), 0.3) AS drop_fraction,
           coalesce(nullif(spike_ratio, 'NaN'), 2) AS spike_ratio
    FROM ${watched} LEFT JOIN watched_limits ON watched_limits.full_name = dataset || '.' || table_name
),
exact AS ${watched_statistics}, stats AS ${rounded}, daily AS ${watched_days},
ratios AS (SELECT part, ratio FROM ${volumes}),
found AS (
    SELECT part, null_rate >= null_critical AS critical
    FROM asked JOIN stats USING (part) WHERE null_rate >= least(null_warning, null_critical)
    UNION ALL SELECT part, false FROM ${column_findings} WHERE detector = 2
    UNION ALL SELECT part, ratio < 1 - drop_fraction
    FROM asked JOIN ratios USING (part) WHERE ratio < 1 - drop_fraction OR ratio > spike_ratio
)
SELECT full_name, 'qc_20250401_063000' AS run_id, count(critical) AS anomaly_count,
       count(*) FILTER (critical) AS critical_count, ratio AS volume_ratio, count(critical) > 0 AS audited
FROM asked JOIN ratios USING (part) LEFT JOIN found USING (part) GROUP BY full_name, ratio
