"""End-to-end daily and on-demand checks of the monitored tables."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    sort_array,
)

from tablewatch.frames import union_all, unnest
from tablewatch.functions import wording
from tablewatch.operators import (
    detect,
    history,
    profile,
    registry,
    requests,
    sampling,
    sketches,
)
from tablewatch.plans import backfill, monitor, outputs
from tablewatch.plans.backlog import RequestBacklog
from tablewatch.queries import shop
from tablewatch.sources.folders import work_folder
from tablewatch.sources.warehouse import TABLE_KEY, PointInTimeWarehouse


def monitor_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the orders table on demand, write alerts and audit records, and return the nested response as one row."""
    return _build_monitor(spark, data_dir).check_table(*shop.ORDERS, shop.RUN_TIME)


def monitor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the orders table on demand and return one row per anomaly, or one row with ``seq`` 0 if there are none."""
    response = monitor_response(spark, data_dir)
    channels = array_join(sort_array(map_keys("alert_channels")), ",")
    exploded_df = response.withColumn("alert_channels", channels).select(
        "*", posexplode_outer("anomalies").alias("place", "anomaly")
    )
    return exploded_df.select(
        *(name for name in response.columns if name != "anomalies"),
        coalesce(col("place") + 1, lit(0)).alias("seq"),
        *(
            f"anomaly.{field}"
            for field in ("anomaly_type", "column_name", "severity", "description")
        ),
    )


def monitor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily checks on the monitored tables and return one summary row per table."""
    summaries = _build_monitor(spark, data_dir).check_tables(
        shop.MONITORED_TABLES, shop.RUN_TIME
    )
    return summaries.select(
        wording.full_name().alias("full_name"),
        "run_id",
        "anomaly_count",
        "critical_count",
        "audited",
    )


def monitor_tables_own_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily checks with each table's registered thresholds and return summaries with the volume ratio."""
    daily_monitor = _build_monitor(spark, data_dir)
    table_limits = registry.registry_from_full_names(
        shop.read(spark, data_dir, "watched_limits"), shop.MONITORED_TABLES
    )
    checks = replace(daily_monitor.checks, monitors=table_limits)
    summaries = replace(daily_monitor, checks=checks).check_tables(
        shop.MONITORED_TABLES, shop.RUN_TIME
    )
    return summaries.select(
        wording.full_name().alias("full_name"),
        "run_id",
        "anomaly_count",
        "critical_count",
        "volume_ratio",
        "audited",
    )


def monitor_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append profiles from two daily runs to the saved history and compare each column with its previous profile."""
    daily_monitor = _build_monitor(spark, data_dir, alerting=False)
    saved_df = shop.read(spark, data_dir, "saved_profiles")
    store = outputs.profile_store(daily_monitor.output)
    yesterday = shop.RUN_TIME - timedelta(days=1)
    store.append(saved_df)
    replace(
        daily_monitor,
        warehouse=PointInTimeWarehouse(daily_monitor.warehouse, yesterday),
    ).check_tables(shop.MONITORED_TABLES, yesterday)
    daily_monitor.check_tables(shop.MONITORED_TABLES, shop.RUN_TIME)
    monitored_df = store.read().where(
        col("table_name").isin([name for _, name in shop.MONITORED_TABLES])
    )
    changes = history.profile_changes(monitored_df).join(
        saved_df.select("profile_id"), "profile_id", "left_anti"
    )
    return changes.select(
        *(
            "table_name",
            "profiled_at",
            "column_name",
            "row_count",
            "null_rate",
            "cardinality",
        ),
        *("is_added", "removed_columns", "row_growth", "cardinality_change"),
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single quality gate verdict across the monitored tables, for use by a scheduler."""
    return monitor.quality_gate(
        shop.warehouse(spark, data_dir), shop.MONITORED_TABLES, shop.RUN_TIME
    )


def monitor_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between alerting and auditing, rerun twice, and count the output rows to check idempotency."""
    daily_monitor = _build_monitor(spark, data_dir)
    interrupted_run = monitor.Run(daily_monitor, shop.MONITORED_TABLES, shop.RUN_TIME)
    interrupted_run.record_reports()
    interrupted_run.queue_alerts()
    daily_monitor.check_tables(shop.MONITORED_TABLES, shop.RUN_TIME)
    daily_monitor.check_tables(shop.MONITORED_TABLES, shop.RUN_TIME)
    return (
        interrupted_run.written()
        .groupBy(*detect.RUN_KEY, "channel")
        .agg(count("*").alias("copies"))
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monitored tables and return all anomalies, including schema drift from their saved profiles."""
    return _detect_anomalies(profile.rule_inputs, spark, data_dir)


def sampled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four detectors, using a 10% sample of each monitored table for faster null-rate and outlier checks."""
    tables = shop.tables(spark, data_dir)
    samples = [
        table.with_rows(
            sampling.random_sample(table.rows, shop.SAMPLE_SEED, limit=None)
        )
        for table in tables
    ]
    sample_sizes = profile.row_counts(samples).withColumnRenamed(
        "row_count", "sample_rows"
    )
    row_counts = sample_sizes.join(profile.row_counts(tables), TABLE_KEY).drop(
        "dataset"
    )
    return _detect_anomalies(
        lambda _: profile.rule_inputs(samples), spark, data_dir
    ).join(row_counts, "table_name")


def approx_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four detectors with a single scan of each monitored table. Only the outlier bounds are approximate."""
    return _detect_anomalies(sketches.approximate_profiles, spark, data_dir)


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily check on the orders table over the quarter and return each day's anomalies."""
    results = backfill.backfill(
        shop.orders(spark, data_dir), *shop.QUARTER, work_folder(spark, "backfill")
    )
    return results.select(
        "dt", "seq", "anomaly_type", "column_name", "severity", "row_count"
    )


def monitor_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw requests into accepted and rejected, and return each with its values or first validation error."""
    backlog = RequestBacklog(work_folder(spark, "requests"))
    backlog.screen(shop.read(spark, data_dir, "monitor_requests"))
    all_requests = union_all([backlog.accepted.read(), backlog.rejected.read()])
    return all_requests.select(
        "request_id",
        isnull("first_error").alias("is_valid"),
        "first_error",
        *requests.REQUEST_VALUES,
    )


def monitor_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each valid request for a monitored table using the request's date, lookback and null threshold."""
    backlog = RequestBacklog(work_folder(spark, "requests"))
    backlog.check(
        shop.read(spark, data_dir, "monitor_requests"), shop.tables(spark, data_dir)
    )
    return backlog.reports.read().select(
        "request_id", "full_name", "run_id", "anomaly_count", "critical_count"
    )


def monitor_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests end to end twice and return the messages and audit records written for each."""
    backlog = RequestBacklog(work_folder(spark, "requests"))
    tables = shop.tables(spark, data_dir)
    raw_df = shop.read(spark, data_dir, "monitor_requests")
    settings = shop.read(spark, data_dir, "alert_settings")
    backlog.serve(raw_df, tables, settings)
    backlog.serve(raw_df, tables, settings)
    grouped_outputs = backlog.written().groupBy(
        "request_id", "channel", "target", "anomaly_count"
    )
    explanations = backlog.responses.read().select("request_id", "explanation")
    return grouped_outputs.agg(count("*").alias("copies")).join(
        explanations, "request_id"
    )


def _detect_anomalies(
    profiler: profile.Profiler, spark: SparkSession, data_dir: str
) -> DataFrame:
    tables = shop.tables(spark, data_dir)
    saved_df = shop.read(spark, data_dir, "saved_profiles")
    reports = detect.check_tables(
        tables, shop.RUN_TIME, detect.Checks(profiler=profiler), saved_df
    )
    return unnest(reports, "anomalies", "table_name")


def _build_monitor(
    spark: SparkSession, data_dir: str, alerting: bool = True
) -> monitor.Monitor:
    """Create a monitor for the shop warehouse with empty output tables."""
    settings = shop.read(spark, data_dir, "alert_settings") if alerting else None
    return monitor.Monitor(
        shop.warehouse(spark, data_dir), work_folder(spark, "monitor"), settings
    )
