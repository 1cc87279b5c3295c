"""Row volume queries, using direct counts for monitored tables and load events for all other tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewatch.functions import rules
from tablewatch.limits import LOOKBACK_DAYS
from tablewatch.operators import duplicates, forecast, loads, profile, volume
from tablewatch.queries import shop
from tablewatch.sources.warehouse import TABLE_KEY

LEARNING_DAYS = (shop.QUARTER[0], date(2025, 3, 17))


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day for each dated table, starting 30 days ago."""
    start_date = shop.TODAY - timedelta(days=volume.COUNT_LOOKBACK_DAYS)
    daily_counts = volume.daily_counts(
        shop.tables(spark, data_dir, shop.DATED_TABLES), "created_at", start_date
    )
    return volume.with_day_rank(daily_counts).select(
        "table_name", "dt", "day_rank", "row_count"
    )


def volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dated table's total row count with its recent daily mean; the ratio is its size in days of data."""
    ratio = col("volume.ratio")
    tables = shop.tables(spark, data_dir, shop.DATED_TABLES)
    daily_counts = volume.daily_counts(
        tables, "created_at", shop.TODAY - timedelta(days=LOOKBACK_DAYS)
    )
    volumes = volume.whole_table_volumes(
        daily_counts, profile.row_counts(tables), shop.TODAY
    )
    return volumes.where(ratio.isNotNull()).select(
        "table_name",
        col("volume.row_count").alias("current_rows"),
        "volume.history_days",
        "volume.mean_rows",
        ratio,
        rules.volume_severity(rules.volume_verdict(ratio)).alias("severity"),
    )


def volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check yesterday's volume against each registered table's thresholds, including tables with no loads."""
    results = loads.check_registered_volumes(
        shop.read(spark, data_dir, "monitors"),
        _read_loads(spark, data_dir),
        shop.LAST_DAY,
    )
    return results.withColumnRenamed("row_count", "current_rows")


def volume_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the volume check for every table and every day of the quarter."""
    volumes = loads.replay_volumes(_read_loads(spark, data_dir), shop.QUARTER)
    return volumes.select(
        *TABLE_KEY,
        "dt",
        "volume.*",
        rules.volume_verdict(col("volume.ratio")).alias("verdict")
    )


def volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a table received less than 70% of its baseline volume. These drops are critical."""
    return (
        volume_drift_by_day(spark, data_dir)
        .where(col("verdict") == "drop")
        .drop("verdict")
    )


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a table received more than twice its baseline volume."""
    return (
        volume_drift_by_day(spark, data_dir)
        .where(col("verdict") == "spike")
        .drop("verdict")
    )


def volume_drift_clean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily check with anomalous days excluded from the baseline, so spikes do not cause false drops."""
    return loads.replay_with_clean_baseline(_read_loads(spark, data_dir), shop.QUARTER)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's last two weeks of volume with a weekly seasonal forecast fitted on earlier data."""
    return forecast.forecast_volumes(
        _read_loads(spark, data_dir), LEARNING_DAYS, shop.LAST_DAY
    )


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered tables that received no rows yesterday and flag whether that is unusual for each table."""
    return loads.stale_tables(
        shop.read(spark, data_dir, "monitors"),
        _read_loads(spark, data_dir),
        shop.LAST_DAY,
    )


def volume_drift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each drop and spike in order volume to sales channels."""
    return volume.attribute_drift(
        shop.read(spark, data_dir, "shop_orders"),
        "created_at",
        "sales_channel",
        shop.QUARTER,
    )


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each morning's order volume verdict with the verdict after including late-arriving rows."""
    return volume.restate_verdicts(
        shop.read(spark, data_dir, "shop_orders"),
        "created_at",
        "loaded_at",
        shop.QUARTER,
    )


def spike_duplicate_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily order duplication and determine whether duplicates or real growth caused each spike."""
    daily_stats = duplicates.diagnose_spikes(
        shop.read(spark, data_dir, "shop_orders"),
        "created_at",
        "order_id",
        ["loaded_at"],
    )
    return daily_stats.withColumnsRenamed(
        {"distinct_keys": "distinct_orders", "key_ratio": "order_ratio"}
    )


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.read(spark, data_dir, "table_loads")
