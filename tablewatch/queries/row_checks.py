"""Row-level checks that locate data quality issues, measure drift and keep invalid rows from being published."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, inline, lit, log, log1p, nanvl

from tablewatch.frames import run_concurrently, union_all
from tablewatch.functions.clock import day_start, utc_day
from tablewatch.operators import (
    clipping,
    consistency,
    distribution,
    drift,
    duplicates,
    outliers,
    sketches,
)
from tablewatch.plans import follow_up
from tablewatch.plans.publish import GatedTable
from tablewatch.queries import shop
from tablewatch.sources.folders import work_folder
from tablewatch.sources.replay import ordered_batches


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each monitored table's first column is a unique key and whether any duplicates conflict."""
    checks = (
        partial(duplicates.key_check, table) for table in shop.tables(spark, data_dir)
    )
    return union_all(run_concurrently(spark, checks)).drop("dataset")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that reference a nonexistent customer, product or campaign and would be dropped by inner joins."""
    orders, *parents = shop.tables(spark, data_dir)
    checks = (
        consistency.count_orphan_keys(orders, parent.rows.columns[0], parent)
        for parent in parents
    )
    return union_all(checks).drop("dataset", "table_name")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ only in case or surrounding whitespace, which splits their group in aggregations."""
    variants = consistency.find_spelling_variants(shop.tables(spark, data_dir))
    return variants.select(
        "table_name",
        "column_name",
        "value",
        "frequency",
        "usual_value",
        "usual_frequency",
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily load latency for orders, to detect a slow feed before it misses the daily check."""
    return consistency.compute_load_delays(
        _read_orders(spark, data_dir), "created_at", "loaded_at"
    )


def segment_null_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the null-rate rule per day and sales channel, to detect anomalies masked by the overall daily rate."""
    anomalies = drift.segment_null_anomalies(
        shop.orders(spark, data_dir), "created_at", "sales_channel"
    )
    return anomalies.select(
        "dt",
        "sales_channel",
        "column_name",
        "row_count",
        "null_rate",
        "severity",
        "day_null_rate",
        "is_hidden",
    )


def numeric_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week distribution drift for each order measure."""
    return drift.distribution_drift(
        _read_orders(spark, data_dir), "created_at", shop.ORDER_MEASURES
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values that appear in or disappear from the orders' categorical and ID columns each week."""
    column_names = (
        "sales_channel",
        "ship_region",
        "status",
        "customer_id",
        "product_id",
    )
    return drift.category_drift(
        _read_orders(spark, data_dir), "created_at", column_names
    )


def json_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect JSON keys added to or removed from the orders' ``extras`` column from one day to the next."""
    changes = drift.json_member_changes(
        _read_orders(spark, data_dir), "created_at", ["extras"]
    )
    return changes.select(
        "dt", "baseline_dt", "member_name", "change_kind", "severity", "row_count"
    )


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batches that pass the quality gate and return the latest version of each published order."""
    orders = _read_orders(spark, data_dir)
    table = GatedTable(
        work_folder(spark, "published-orders"),
        orders.schema,
        key="order_id",
        load_column="loaded_at",
        required=("customer_id", "product_id", "amount", "created_at"),
        tie_breakers=("status", "amount"),
    )
    day_aligned_batches = ordered_batches(
        orders, col("loaded_at"), boundary=day_start(utc_day("loaded_at"))
    )
    for batch_id, batch in enumerate(day_aligned_batches):
        table.publish(f"batch-{batch_id}", batch)
    amount = nanvl("amount", lit(None)).alias("amount")
    return table.published.read().select(
        "order_id", "status", amount, "loaded_at", "first_loaded_at"
    )


def outlier_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the orders into quarantined and clean rows, and list each value outside the IQR fences."""
    quarantined, _ = follow_up.quarantine_outliers(
        _read_orders(spark, data_dir),
        shop.ORDER_MEASURES,
        work_folder(spark, "outliers"),
    )
    return quarantined.select("order_id", "loaded_at", inline("faults"))


def approx_rolling_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily outliers in the order measures, using approximate IQR fences from the preceding week."""
    return sketches.rolling_fence_counts(
        _read_orders(spark, data_dir), "created_at", shop.ORDER_MEASURES
    )


def zscore_iterative_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order measure's mean and standard deviation per sales channel after iterative sigma clipping."""
    values = distribution.unpivot_numeric_columns(
        _read_orders(spark, data_dir), shop.ORDER_MEASURES, ["sales_channel"]
    )
    return clipping.clip(values, ["sales_channel", "column_name"]).withColumnRenamed(
        "clips", "rounds"
    )


def multivariate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent orders by Mahalanobis distance over log-scaled quantity, amount and discount, per sales channel."""
    quantity, amount, discount = (
        col(name).cast("double") for name in shop.ORDER_MEASURES
    )
    is_finite = greatest(quantity, amount, discount) < math.inf
    valid_orders = _read_orders(spark, data_dir).where(
        (quantity > 0) & (amount > 0) & (discount >= 0) & is_finite
    )
    features = [log(quantity), log(amount), log1p(discount)]
    is_new = col("loaded_at") >= shop.BASELINE_END
    model = outliers.fit_covariance_model(
        valid_orders.where(~is_new), "sales_channel", features
    )
    scored = outliers.with_mahalanobis_distance(
        valid_orders.where(is_new), model, "sales_channel", features
    )
    return scored.select(
        "order_id", "loaded_at", "sales_channel", "distance", "is_outlier"
    )


def missing_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a missing ``customer_id`` for each recent order from its categorical features."""
    features = ("sales_channel", "ship_region", "status", "is_gift")
    scored = follow_up.predict_missing_values(
        _read_orders(spark, data_dir),
        "customer_id",
        features,
        "loaded_at",
        shop.BASELINE_END,
        work_folder(spark, "missing-values"),
    )
    return scored.select(
        "order_id", "loaded_at", "sales_channel", "is_missing", "probability"
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.read(spark, data_dir, "shop_orders")
