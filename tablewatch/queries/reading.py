"""Queries that read tables from the catalog, from files, through SQL and by sampling."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewatch.frames import checkpoint, run_concurrently
from tablewatch.operators import columns, frequencies, profile, sampling, volume
from tablewatch.queries import shop
from tablewatch.sources import files
from tablewatch.sources.folders import work_folder
from tablewatch.sources.warehouse import TABLE_KEY, Table, run_sql

MAX_QUANTITY = 100

# Pre-aggregate orders before the join to avoid skew: even the busiest customer contributes one row per channel.
INVALID_ORDERS_SQL = """
WITH per_customer AS (
    SELECT sales_channel, customer_id, count(*) AS row_count,
           count_if(amount < 0) AS negative_amounts,
           count_if(quantity < 1 OR quantity > :max_quantity) AS bad_quantities
    FROM IDENTIFIER(:orders)
    GROUP BY sales_channel, customer_id
)
SELECT sales_channel, sum(row_count) AS row_count, sum(negative_amounts) AS negative_amounts,
       sum(bad_quantities) AS bad_quantities,
       sum(IF(customer_id IS NOT NULL AND known_id IS NULL, row_count, 0)) AS unknown_customers
FROM per_customer
LEFT JOIN (SELECT DISTINCT customer_id AS known_id FROM IDENTIFIER(:customers)) ON customer_id = known_id
GROUP BY sales_channel
"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the orders through a catalog table, JSON and CSV, and profile each copy to check for data loss."""
    orders = shop.read(spark, data_dir, "shop_orders")
    out_dir = work_folder(spark, "exports")
    dataset = f"exports_{uuid.uuid4().hex}"
    table_name = f"{dataset}.shop_orders"

    def round_trip_catalog() -> Table:
        orders.write.saveAsTable(table_name, "parquet", path=(out_dir / "parquet").path)
        return Table(
            dataset, "catalog", files.scan(spark, table_name, schema=orders.schema)
        )

    def round_trip(file_format: str) -> Table:
        files.export(orders, (out_dir / file_format).path, file_format)
        return Table(
            dataset,
            file_format,
            files.scan(spark, (out_dir / file_format).path, file_format, orders.schema),
        )

    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :place",
        {"name": dataset, "place": (out_dir / "dataset").path},
    )
    try:
        copies = run_concurrently(
            spark,
            [round_trip_catalog, lambda: round_trip("json"), lambda: round_trip("csv")],
        )
        metrics = frequencies.content_metrics(copies)
        source = col("table_name").alias("source")
        return checkpoint(
            metrics.select(
                source,
                "column_name",
                "row_count",
                "null_count",
                "cardinality",
                "total_length",
            )
        )
    finally:
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": dataset})


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL check that counts orders with invalid values or unknown customers per sales channel."""
    input_tables = {
        "orders": shop.read(spark, data_dir, "shop_orders"),
        "customers": shop.read(spark, data_dir, "shop_customers"),
    }
    return run_sql(
        spark, INVALID_ORDERS_SQL, {"max_quantity": MAX_QUANTITY}, input_tables
    )


def schema_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each monitored table's columns with their type, mode and the table's row count."""
    tables = shop.tables(spark, data_dir)
    fields = columns.describe(tables).join(profile.row_counts(tables), TABLE_KEY)
    return fields.select(
        *TABLE_KEY,
        "ordinal",
        "column_name",
        "type_family",
        "field_mode",
        "is_numeric",
        "row_count",
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of each monitored table."""
    return profile.row_counts(shop.tables(spark, data_dir))


def table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the orders, capped at 100,000 rows."""
    sample = sampling.repeatable_sample(
        shop.read(spark, data_dir, "shop_orders"), shop.SAMPLE_SEED
    )
    return sample.select(
        "order_id",
        "customer_id",
        "sales_channel",
        "status",
        "amount",
        "created_at",
        "loaded_at",
    )


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from the last 30 days, including today's and future-dated orders."""
    recent_orders = volume.recent_rows(
        shop.read(spark, data_dir, "shop_orders"), "created_at", shop.TODAY
    )
    return recent_orders.select("order_id", "created_at", "loaded_at")
