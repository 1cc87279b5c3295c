"""Queries that replay a stored table through a streaming job in arrival order, restarting it between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewatch.operators.alerts import message_text
from tablewatch.queries import shop
from tablewatch.sources.folders import work_folder
from tablewatch.sources.replay import ordered_batches
from tablewatch.streaming.aggregates import (
    DailyRowCounts,
    NullRateWindows,
    RunningProfile,
)
from tablewatch.streaming.deliveries import DeliveryMonitor, OutlierMonitor
from tablewatch.streaming.job import StreamJob
from tablewatch.streaming.records import (
    AlertRelay,
    RequestResponder,
    SchemaChangeMonitor,
    VolumeAlerts,
)


def stream_daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily order counts incrementally as orders arrive."""
    orders = shop.read(spark, data_dir, "shop_orders").select("created_at", "loaded_at")
    return _replay(
        DailyRowCounts(work_folder(spark, "stream"), "created_at", "loaded_at"),
        orders,
        "loaded_at",
    )


def stream_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running profile of the order measures per sales channel."""
    orders = shop.read(spark, data_dir, "shop_orders").select(
        "sales_channel", *shop.ORDER_MEASURES, "loaded_at"
    )
    job = RunningProfile(
        work_folder(spark, "stream"), "sales_channel", shop.ORDER_MEASURES
    )
    return _replay(job, orders, "loaded_at")


def stream_null_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high null rates in key order columns over 24-hour windows that slide every six hours."""
    columns = ("customer_id", "product_id", "ship_region", "amount", "created_at")
    orders = shop.read(spark, data_dir, "shop_orders").select(*columns, "loaded_at")
    return _replay(
        NullRateWindows(work_folder(spark, "stream"), "loaded_at", columns),
        orders,
        "loaded_at",
    )


def incremental_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and audit each daily load of orders as it arrives."""
    job = DeliveryMonitor(work_folder(spark, "stream"), shop.ORDERS, "loaded_at")
    return _replay(job, shop.read(spark, data_dir, "shop_orders"), "loaded_at")


def stream_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incoming orders whose amount is an outlier for their product, using precomputed IQR fences."""
    orders = shop.read(spark, data_dir, "shop_orders").select(
        "order_id", "product_id", "amount", "loaded_at"
    )
    monitor = OutlierMonitor(
        work_folder(spark, "stream"),
        orders.schema,
        key="order_id",
        group="product_id",
        name="amount",
    )
    monitor.learn(orders.where(col("loaded_at") < shop.BASELINE_END))
    outliers = _replay(
        monitor, orders.where(col("loaded_at") >= shop.BASELINE_END), "loaded_at"
    )
    basis = when(col("own_fences"), "product").otherwise("table").alias("basis")
    return outliers.select(
        "order_id", "product_id", "amount", basis, "lower_fence", "upper_fence"
    )


def stream_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit volume drop and spike alerts for all tables from their load events as each day closes."""
    job = VolumeAlerts(work_folder(spark, "stream"), first_day=shop.QUARTER[0])
    return _replay(job, shop.read(spark, data_dir, "table_loads"), "loaded_at")


def stream_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added and removed columns as profiles arrive."""
    schemas = shop.read(spark, data_dir, "saved_profiles").drop("column_stats")
    return _replay(
        SchemaChangeMonitor(work_folder(spark, "stream")), schemas, "profile_id"
    )


def stream_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log into the alert outbox and render each message as plain text."""
    relay = AlertRelay(
        work_folder(spark, "stream"), shop.read(spark, data_dir, "alert_settings")
    )
    outbox = _replay(relay, shop.read(spark, data_dir, "dq_audit_log"), "created_at")
    return outbox.withColumn("payload", message_text()).drop("subject")


def stream_monitor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each incoming check request using its table's latest profile as of the request time."""
    responder = RequestResponder(
        work_folder(spark, "stream"), shop.read(spark, data_dir, "saved_profiles")
    )
    return _replay(
        responder, shop.read(spark, data_dir, "monitor_requests"), "received_at"
    )


def _replay(job: StreamJob, rows: DataFrame, arrival_column: str) -> DataFrame:
    return job.replay(ordered_batches(rows, col(arrival_column)))
