"""Shop warehouse configuration: the monitored tables and the run timestamp used for checks."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tablewatch.functions.clock import last_complete_day
from tablewatch.sources.warehouse import FolderWarehouse, Table, TableName, open_tables

RUN_TIME = datetime(2025, 4, 1, 6, 30, tzinfo=timezone.utc)
TODAY = RUN_TIME.date()
LAST_DAY = last_complete_day(RUN_TIME)
QUARTER = (date(2025, 1, 1), LAST_DAY)
# Baselines and models are fitted on rows loaded before this cutoff and score the remaining rows.
BASELINE_END = datetime(2025, 3, 1, tzinfo=timezone.utc)

ORDERS = ("ecommerce", "shop_orders")
CUSTOMERS = ("ecommerce", "shop_customers")
PRODUCTS = ("ecommerce", "shop_products")
CAMPAIGNS = ("marketing", "ad_campaigns")
DATED_TABLES = (ORDERS, CUSTOMERS, PRODUCTS)
MONITORED_TABLES = (*DATED_TABLES, CAMPAIGNS)

ORDER_MEASURES = ("quantity", "amount", "discount")
SAMPLE_SEED = 42


def warehouse(spark: SparkSession, data_dir: str) -> FolderWarehouse:
    """Return a warehouse over the monitored tables in ``data_dir``."""
    return FolderWarehouse(
        spark, data_dir, {name: dataset for dataset, name in MONITORED_TABLES}
    )


def tables(
    spark: SparkSession,
    data_dir: str,
    table_names: tuple[TableName, ...] = MONITORED_TABLES,
) -> list[Table]:
    """Open the given tables, defaulting to all monitored tables."""
    return open_tables(warehouse(spark, data_dir), table_names)


def orders(spark: SparkSession, data_dir: str) -> Table:
    """Open the orders table, the largest monitored table."""
    return warehouse(spark, data_dir).table(*ORDERS)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read any Parquet table in ``data_dir`` by its unqualified name."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
