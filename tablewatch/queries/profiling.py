"""Table profiling queries: exact, sampled and approximate profiles, plus individual statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tablewatch.frames import unnest
from tablewatch.functions import rules, values
from tablewatch.functions.rules import NUMERIC_STATISTICS
from tablewatch.operators import (
    columns,
    distribution,
    frequencies,
    profile,
    sampling,
    sketches,
)
from tablewatch.plans.daily_profiles import DailyProfiles
from tablewatch.queries import shop
from tablewatch.sources.folders import work_folder
from tablewatch.sources.replay import monthly_batches
from tablewatch.sources.stores import save
from tablewatch.sources.warehouse import FolderWarehouse, open_tables

COLUMN_KEY = ("table_name", "column_name")
DISCRETE_FAMILIES = ("string", "integer", "decimal", "boolean", "date")
SHARED_TABLES = (
    "region nation customer supplier part orders lineitem events documents embeddings pages benchmark labels "
    "conversations"
).split()


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monitored table and flatten the nested result to one row per column."""
    profiles = profile.table_profiles(shop.tables(spark, data_dir), shop.RUN_TIME)
    column_stats = unnest(
        profiles, "column_stats", "table_name", "row_count", number="ordinal"
    )
    metadata_columns = ("table_name", "ordinal", "column_name", "dtype", "row_count")
    return column_stats.select(
        *metadata_columns, "null_rate", "cardinality", *NUMERIC_STATISTICS, "top_values"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, unrounded profile of each column in the orders table."""
    profiles = profile.column_profiles([shop.orders(spark, data_dir)])
    return profiles.select(
        "column_name", "null_rate", "cardinality", *NUMERIC_STATISTICS, "top_values"
    )


def sampled_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a 10% random sample of the orders and include the full table's row count."""
    sample_profiles = sampling.sampled_profiles(
        [shop.orders(spark, data_dir)], shop.SAMPLE_SEED, top=False
    )
    rounded = profile.round_statistics(sample_profiles)
    return rounded.select(
        "column_name",
        "row_count",
        "sample_rows",
        "null_rate",
        "cardinality",
        *NUMERIC_STATISTICS,
    )


def profiled_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the monitored columns that get numeric statistics: numeric columns with a non-missing value."""
    profiles = profile.null_profiles(shop.tables(spark, data_dir))
    has_statistics = col("is_numeric") & (col("null_count") < col("row_count"))
    return profiles.select(
        *COLUMN_KEY, "ordinal", "is_numeric", has_statistics.alias("has_statistics")
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values included in each column's statistics and those excluded as null or NaN."""
    profiles = profile.null_profiles(shop.tables(spark, data_dir))
    return profiles.select(
        *COLUMN_KEY,
        (col("row_count") - col("null_count")).alias("value_count"),
        "null_count",
    )


def null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of null or NaN values in each column."""
    return profile.null_profiles(shop.tables(spark, data_dir)).select(
        *COLUMN_KEY, "null_rate"
    )


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column."""
    return profile.column_profiles(
        shop.tables(spark, data_dir), numeric=False, top=False
    ).select(*COLUMN_KEY, "cardinality")


def numeric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each numeric column that has values."""
    return _moments(spark, data_dir).select(*COLUMN_KEY, "mean")


def numeric_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample standard deviation of each numeric column that has values."""
    return _moments(spark, data_dir).select(*COLUMN_KEY, "std")


def numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each numeric column that has values."""
    return _moments(spark, data_dir).select(*COLUMN_KEY, "min_val", "max_val")


def numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact, linearly interpolated quartiles of each numeric column that has values."""
    tables = shop.tables(spark, data_dir)
    summary = distribution.summarize(columns.number_cells(tables), ["column_id"])
    return columns.with_column_metadata(summary, tables).select(
        *COLUMN_KEY, "p25", "p75"
    )


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate and numeric statistics used in threshold checks, rounded to four decimal places."""
    metrics = profile.round_statistics(
        profile.rule_inputs(shop.tables(spark, data_dir))
    )
    return metrics.select(*COLUMN_KEY, "null_rate", *NUMERIC_STATISTICS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each string, integer, decimal, boolean and date column."""
    discrete_tables = [
        table.only(
            field.name
            for field in table.rows.schema
            if values.type_family(field.dataType) in DISCRETE_FAMILIES
        )
        for table in shop.tables(spark, data_dir)
    ]
    return frequencies.top_values(discrete_tables).select(
        *COLUMN_KEY, "value_rank", "value_text", "frequency"
    )


def low_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constant and categorical columns, defined as having at most five distinct values."""
    stats = frequencies.low_cardinality_columns(shop.tables(spark, data_dir))
    return stats.select(
        *COLUMN_KEY,
        "cardinality",
        "value_count",
        (col("cardinality") == 1).alias("is_constant"),
    )


def nested_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nested struct and array fields of customers and products, and apply the null-rate rule."""
    return profile.nested_field_profiles(
        shop.tables(spark, data_dir, (shop.CUSTOMERS, shop.PRODUCTS))
    ).select(
        "table_name",
        col("column_name").alias("field_path"),
        col("row_count").alias("slot_count"),
        *("null_rate", "cardinality", "min_val", "max_val", "mean"),
        rules.null_severity("null_rate").alias("severity"),
    )


def dataset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the null-rate and outlier rules to every column of the shared dataset, without per-table configuration."""
    warehouse = FolderWarehouse(spark, data_dir, dict.fromkeys(SHARED_TABLES, "shared"))
    tables = open_tables(warehouse, [("shared", name) for name in SHARED_TABLES])
    return profile.round_statistics(profile.column_profiles(tables, top=False)).select(
        *(*COLUMN_KEY, "row_count", "null_count", "cardinality"),
        rules.null_severity("null_rate").alias("null_severity"),
        rules.crosses_fence(struct(*NUMERIC_STATISTICS), fresh=True).alias(
            "iqr_outlier"
        ),
    )


def daily_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily order profiles by merging one batch per load month, delivering the last batch twice."""
    store = DailyProfiles(
        work_folder(spark, "daily-profiles"),
        shop.ORDER_MEASURES,
        "created_at",
        "loaded_at",
    )
    batches = list(
        monthly_batches(shop.read(spark, data_dir, "shop_orders"), "loaded_at").items()
    )
    for month, batch in batches + batches[-1:]:
        store.merge(month, batch)
    return store.profiles.read()


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monitored tables in a single scan, using approximate distinct counts and quartiles."""
    return sketches.approximate_profiles(shop.tables(spark, data_dir)).select(
        *(*COLUMN_KEY, "row_count", "null_count"),
        col("cardinality").alias("approx_cardinality"),
        "min_val",
        "max_val",
        col("p25").alias("approx_p25"),
        col("p75").alias("approx_p75"),
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each high-cardinality order column, with approximate counts."""
    column_names = ("customer_id", "product_id", "campaign_id", "ship_region", "note")
    top_k = sketches.approximate_top_values(
        shop.read(spark, data_dir, "shop_orders"), column_names
    )
    return top_k.select(
        "column_name",
        "value_rank",
        "value_text",
        col("frequency").alias("approx_frequency"),
    )


def approx_rolling_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7- and 30-day distinct counts of orders, customers and products from stored daily sketches."""
    id_columns = ("order_id", "customer_id", "product_id")
    sketch_df = sketches.daily_distinct_sketches(
        shop.read(spark, data_dir, "shop_orders"), "created_at", id_columns
    )
    return sketches.rolling_cardinality(
        save(sketch_df, work_folder(spark, "sketches")),
        id_columns,
        shop.QUARTER,
        windows=(7, 30),
    )


def _moments(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = shop.tables(spark, data_dir)
    return columns.with_column_metadata(
        profile.numeric_moments(tables).where(col("value_count") > 0), tables
    )
