"""Anomaly detectors. Each maps part of a single profile row to an array of anomalies, so no shuffle is needed.

An anomaly is a struct of ``anomaly_type``, ``column_name``, ``severity``, ``metric_value``, ``threshold`` and
``description``. A report concatenates these arrays and numbers the anomalies by position.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    struct,
    transform,
    when,
)

from tablewatch import limits
from tablewatch.functions import rules, wording
from tablewatch.functions.rules import Limit


def select_stats_fields(*names: str, source: str = "column_stats") -> Column:
    """Select ``column_name`` and the given fields from a profile's column statistics, so the scan prunes the rest."""
    return arrays_zip(
        *(col(f"{source}.{name}").alias(name) for name in ("column_name", *names))
    )


def null_findings(
    warning: Limit = limits.NULL_WARNING, critical: Limit = limits.NULL_CRITICAL
) -> Column:
    """Return one anomaly per ``column_stats`` entry whose null rate meets or exceeds a threshold."""

    def get_severity(stats: Column) -> Column:
        return rules.null_severity(stats["null_rate"], warning, critical)

    def build_finding(stats: Column) -> Column:
        name = stats["column_name"]
        rate = stats["null_rate"]
        severity = get_severity(stats)
        threshold = when(severity == "critical", critical).otherwise(warning)
        return _build_anomaly(
            "null_rate",
            name,
            severity,
            rate,
            threshold,
            wording.format_null_anomaly(name, rate, threshold),
        )

    return transform(
        F.filter(
            select_stats_fields("null_rate"),
            lambda stats: get_severity(stats).isNotNull(),
        ),
        build_finding,
    )


def outlier_findings(fresh: bool = False) -> Column:
    """Return one anomaly per ``column_stats`` entry with an IQR outlier. See ``crosses_fence`` for ``fresh``."""
    outlier_stats = F.filter(
        select_stats_fields(*rules.NUMERIC_STATISTICS),
        lambda stats: rules.crosses_fence(stats, fresh=fresh),
    )
    return transform(outlier_stats, outlier_finding)


def outlier_finding(stats: Column) -> Column:
    """Build an IQR anomaly. It always reports the maximum against the upper fence; the description has both fences."""
    name = stats["column_name"]
    lower, upper = rules.fences(stats["p25"], stats["p75"])
    return _build_anomaly(
        "iqr_outlier",
        name,
        "low",
        stats["max_val"],
        upper,
        wording.format_outlier_anomaly(name, lower, upper),
    )


def zscore_findings() -> Column:
    """Return one anomaly per ``column_stats`` entry whose minimum or maximum has an absolute z-score above 3."""
    return transform(
        F.filter(select_stats_fields(*rules.ZSCORE_STATISTICS), rules.deviates),
        zscore_finding,
    )


def zscore_finding(stats: Column) -> Column:
    """Build a z-score anomaly. The metric is the absolute z-score of the value furthest from the mean."""
    name = stats["column_name"]
    zscore = rules.extreme_zscore(stats)
    description = wording.format_zscore_anomaly(
        name, rules.extreme_value(stats), zscore
    )
    return _build_anomaly(
        "zscore", name, "low", zscore, limits.ZSCORE_LIMIT, description
    )


def volume_findings(
    volume: Column,
    lookback_days: Column | int = limits.LOOKBACK_DAYS,
    drop_fraction: Limit = limits.DROP_FRACTION,
    spike_ratio: Limit = limits.SPIKE_RATIO,
) -> Column:
    """Return one anomaly for a drop or spike in ``volume`` (``row_count``, ``mean_rows``, ``ratio``); empty if null."""
    ratio = volume["ratio"]
    verdict = rules.volume_verdict(ratio, drop_fraction, spike_ratio)
    severity = rules.volume_severity(verdict)
    threshold = when(verdict == "drop", 1 - drop_fraction).otherwise(spike_ratio)
    description = wording.format_volume_anomaly(verdict, volume, lit(lookback_days))
    finding = _build_anomaly(
        "volume_drift", None, severity, ratio, threshold, description
    )
    return when(severity.isNotNull(), array(finding)).otherwise(array())


def diff_column_names(names: Column | str, baseline_names: Column | str) -> Column:
    """Return (``column_name``, ``change_kind``) structs for added, then removed, columns. Empty without a baseline."""

    def label_difference(
        left: Column | str, right: Column | str, change_kind: str
    ) -> Column:
        return transform(
            array_except(left, right),
            lambda name: struct(
                name.alias("column_name"), lit(change_kind).alias("change_kind")
            ),
        )

    changes = concat(
        label_difference(names, baseline_names, "added"),
        label_difference(baseline_names, names, "removed"),
    )
    return coalesce(changes, array())


def schema_findings(names: Column | str, baseline_names: Column | str) -> Column:
    """Return one anomaly per added or removed column. Types, modes and column order are ignored."""

    def build_finding(change: Column) -> Column:
        name = change["column_name"]
        change_kind = change["change_kind"]
        return _build_anomaly(
            "schema_change",
            name,
            rules.change_severity(change_kind),
            None,
            None,
            wording.format_schema_anomaly(name, change_kind),
        )

    return transform(diff_column_names(names, baseline_names), build_finding)


def count_severity(anomalies: Column | str, severity: str) -> Column:
    """Count the anomalies with exactly the given severity."""
    return array_size(
        F.filter(anomalies, lambda anomaly: anomaly["severity"] == severity)
    ).cast("long")


def count_type(anomalies: Column | str, anomaly_type: str) -> Column:
    """Count the anomalies of the given type."""
    return array_size(
        F.filter(anomalies, lambda anomaly: anomaly["anomaly_type"] == anomaly_type)
    ).cast("long")


def _build_anomaly(
    anomaly_type: str,
    column_name: Column | None,
    severity: Column | str,
    metric: Column | None,
    threshold: Limit | None,
    description: Column,
) -> Column:
    return struct(
        lit(anomaly_type).alias("anomaly_type"),
        lit(column_name).cast("string").alias("column_name"),
        lit(severity).alias("severity"),
        lit(metric).cast("double").alias("metric_value"),
        lit(threshold).cast("double").alias("threshold"),
        description.alias("description"),
    )
