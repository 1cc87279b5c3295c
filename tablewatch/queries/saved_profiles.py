"""Anomaly detection and change tracking over the saved profiles of all warehouse tables."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, explode, inline

from tablewatch.frames import unnest
from tablewatch.functions import clock, findings, rules
from tablewatch.operators import detect, history, lineage, registry
from tablewatch.operators.history import PROFILE_KEY
from tablewatch.plans import follow_up, outputs
from tablewatch.plans.current_profiles import CurrentProfiles
from tablewatch.queries import shop
from tablewatch.sources.folders import work_folder
from tablewatch.sources.replay import ordered_batches
from tablewatch.sources.warehouse import TABLE_KEY

PROFILED_DAYS = (date(2025, 3, 1), shop.LAST_DAY)
LEARNING_END = datetime(2025, 3, 16, tzinfo=timezone.utc)
CANDIDATE_LIMITS = {
    "null_rate": [Decimal("0.01"), Decimal("0.05"), Decimal("0.10"), Decimal("0.20")],
    "iqr_outlier": [Decimal("1.50"), Decimal("2.00"), Decimal("3.00")],
}


def flag_null_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a message for each profiled column with a null rate above 5%."""
    return detect.find_null_issues(_read_profiles(spark, data_dir), *PROFILE_KEY)


def null_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiled columns with a null rate of at least 5% (medium) or at least 20% (critical)."""
    return unnest(
        _read_profiles(spark, data_dir), findings.null_findings(), *PROFILE_KEY
    ).drop("anomaly_type")


def iqr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiled numeric columns whose minimum or maximum is outside the IQR fences."""
    stats = col("stats")
    lower_fence, _ = rules.fences(stats["p25"], stats["p75"])
    outlier_stats = _explode_column_stats(
        spark, data_dir, rules.NUMERIC_STATISTICS
    ).where(rules.crosses_fence(stats))
    anomalies = outlier_stats.select(
        *PROFILE_KEY,
        lower_fence.alias("lower_fence"),
        inline(array(findings.outlier_finding(stats))),
    )
    metric_columns = ("lower_fence", "metric_value", "threshold")
    return anomalies.select(
        *PROFILE_KEY, "column_name", "severity", *metric_columns, "description"
    )


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiled numeric columns whose minimum or maximum is more than three standard deviations from the mean."""
    stats = col("stats")
    extreme_value = rules.extreme_value(stats).alias("extreme_value")
    outlier_stats = _explode_column_stats(
        spark, data_dir, rules.ZSCORE_STATISTICS
    ).where(rules.deviates(stats))
    anomalies = outlier_stats.select(
        *PROFILE_KEY, extreme_value, inline(array(findings.zscore_finding(stats)))
    )
    return anomalies.select(
        *PROFILE_KEY,
        "column_name",
        "severity",
        "extreme_value",
        "metric_value",
        "threshold",
    )


def per_table_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the null-rate rule using each table's registered thresholds."""
    anomalies = registry.null_anomalies_by_table_limits(
        _read_profiles(spark, data_dir), shop.read(spark, data_dir, "monitors")
    )
    return anomalies.select(
        *PROFILE_KEY,
        "column_name",
        "severity",
        "metric_value",
        "threshold",
        "is_custom",
    )


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies from each of the four detectors per saved profile, including profiles with none."""
    labels = {
        "null_rate": "null",
        "iqr_outlier": "iqr",
        "volume_drift": "volume",
        "schema_change": "schema",
    }
    counts = (
        findings.count_type("anomalies", kind).alias(f"{label}_findings")
        for kind, label in labels.items()
    )
    return _build_reports(spark, data_dir).select(
        *PROFILE_KEY,
        "run_id",
        *counts,
        "anomaly_count",
        "critical_count",
        "has_anomalies",
    )


def anomaly_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved profile's anomalies, numbered by detector and then by column."""
    return unnest(_build_reports(spark, data_dir), "anomalies", "profile_id").drop(
        "description"
    )


def anomaly_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description of each anomaly in every saved profile."""
    anomalies = unnest(_build_reports(spark, data_dir), "anomalies", "profile_id")
    return anomalies.select("profile_id", "seq", "anomaly_type", "description")


def run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved profile's run ID, which is its UTC timestamp at second precision."""
    return _read_profiles(spark, data_dir).select(
        *PROFILE_KEY, "profiled_at", clock.run_id("profiled_at").alias("run_id")
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each dataset would have raised under each candidate threshold."""
    results = history.backtest(_read_profiles(spark, data_dir), CANDIDATE_LIMITS)
    return results.withColumn("threshold", col("threshold").cast("decimal(4,2)"))


def learned_null_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn per-column null-rate thresholds and compare them with the fixed threshold.

    The first half of March is the training set and the second half is the test set.
    """
    results = follow_up.learn_null_limits(
        _read_profiles(spark, data_dir), LEARNING_END, work_folder(spark, "null-limits")
    )
    return results.select(
        *TABLE_KEY,
        "column_name",
        "train_count",
        "test_count",
        "learned_limit",
        "learned_alerts",
        "fixed_alerts",
    )


def profile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a profile store in batches, replay the first batch, and pair each stored profile with its baseline."""
    store = outputs.profile_store(work_folder(spark, "profiles"))
    batches = ordered_batches(_read_profiles(spark, data_dir), col("profile_id"))
    for batch in batches + batches[:1]:
        store.append_new(batch)
    stored_profiles = store.read().select(
        *PROFILE_KEY, "profiled_at", "row_count", history.column_names()
    )
    return history.with_baseline(stored_profiles, "row_count", "names").select(
        *PROFILE_KEY,
        "profiled_at",
        col("baseline.profile_id").alias("baseline_id"),
        col("baseline.profiled_at").alias("baseline_at"),
        array_join("baseline.names", ",").alias("previous_columns"),
        (col("row_count") - col("baseline.row_count")).alias("row_growth"),
    )


def latest_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all profiles in batches, replay the first batch, and return each column's current profile."""
    store = CurrentProfiles(work_folder(spark, "current-profiles"))
    batches = ordered_batches(_read_profiles(spark, data_dir), col("profile_id"))
    for batch in batches + batches[:1]:
        store.merge(batch)
    metadata = ("ordinal", "profile_id", "profiled_at")
    return store.columns().select(
        *TABLE_KEY,
        "column_name",
        *metadata,
        "dtype",
        "null_rate",
        "cardinality",
        "mean",
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose mean or most frequent values changed sharply since the previous profile."""
    return history.profile_drift(_read_profiles(spark, data_dir))


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns added or removed between consecutive profiles of each table."""
    return history.schema_changes(_read_profiles(spark, data_dir))


def schema_columns_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added columns, which downstream models may need to include."""
    return (
        schema_changes(spark, data_dir)
        .where(col("change_kind") == "added")
        .drop("seq", "change_kind")
    )


def schema_columns_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removed columns, which break queries that reference them."""
    return (
        schema_changes(spark, data_dir)
        .where(col("change_kind") == "removed")
        .drop("seq", "change_kind")
    )


def schema_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and mode history, with the validity period of each version."""
    return history.column_version_history(_read_profiles(spark, data_dir))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tables that depend, directly or transitively, on a table with a removed column."""
    return lineage.downstream_impact(
        schema_changes(spark, data_dir), shop.read(spark, data_dir, "table_lineage")
    )


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in March during which a registered table was not profiled."""
    return registry.missed_runs(
        shop.read(spark, data_dir, "monitors"),
        _read_profiles(spark, data_dir),
        PROFILED_DAYS,
    )


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.read(spark, data_dir, "saved_profiles")


def _explode_column_stats(
    spark: SparkSession, data_dir: str, statistics: tuple[str, ...]
) -> DataFrame:
    return _read_profiles(spark, data_dir).select(
        *PROFILE_KEY, explode(findings.select_stats_fields(*statistics)).alias("stats")
    )


def _build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.check_saved_profiles(
        _read_profiles(spark, data_dir), shop.read(spark, data_dir, "table_loads")
    )
