"""Daily row counts and volume checks against a rolling baseline.

``daily`` always has one row per key and ``dt``, with a ``row_count``. A day's baseline consists of the non-empty days
in its lookback window, so an empty day is evaluated as zero rows but is excluded from later means.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tablewatch import limits
from tablewatch.frames import checkpoint, create_empty_df, union_all
from tablewatch.functions import rules
from tablewatch.functions.clock import (
    Period,
    day_of,
    explode_days,
    has_day_column,
    last_closed_day,
    within_days,
)
from tablewatch.sources.warehouse import TABLE_KEY, Table

DATE_COLUMN = "created_at"
COUNT_LOOKBACK_DAYS = 30

DAILY_SCHEMA = "dataset string, table_name string, dt date, row_count bigint"


def recent_rows(
    df: DataFrame,
    date_column: str,
    today: date,
    lookback_days: int = COUNT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return rows dated on or after ``today`` minus ``lookback_days``, including today's and future-dated rows."""
    return df.where(within_days(df, date_column, today - timedelta(days=lookback_days)))


def daily_counts(
    tables: Sequence[Table],
    date_column: str,
    start_date: date,
    end_date: date | None = None,
) -> DataFrame:
    """Count rows per table and day from ``start_date``, omitting empty days. Raise if the date column is missing."""

    def count_by_day(df: DataFrame) -> DataFrame:
        grouped = df.where(within_days(df, date_column, start_date, end_date)).groupBy(
            day_of(df, date_column).alias("dt")
        )
        return grouped.agg(count("*").alias("row_count"))

    return union_all(table.label(count_by_day(table.rows)) for table in tables)


def history_counts(
    tables: Sequence[Table],
    start_date: date,
    end_date: date | None,
    lookback_days: int,
    date_column: str | None = None,
) -> DataFrame:
    """Return daily row counts for a date range and its lookback window.

    If ``date_column`` is not given, tables without the default date column are skipped.
    """
    dated_tables = [
        table
        for table in tables
        if date_column or has_day_column(table.rows, DATE_COLUMN)
    ]
    if not dated_tables:
        return create_empty_df(tables[0].rows.sparkSession, DAILY_SCHEMA)
    return daily_counts(
        dated_tables,
        date_column or DATE_COLUMN,
        *extend_by_lookback((start_date, end_date), lookback_days)
    )


def extend_by_lookback(
    period: Period, lookback_days: int = limits.LOOKBACK_DAYS
) -> Period:
    """Move the start of the period back by ``lookback_days``."""
    return date.fromordinal(max(period[0].toordinal() - lookback_days, 1)), period[1]


def aggregate_volume(row_count: Column | str = "row_count") -> Column:
    """Aggregate daily counts, each ``lag`` days before the evaluated day, into that day's volume.

    A volume is a struct of ``row_count``, ``history_days``, ``mean_rows`` and ``ratio``.
    """
    row_count = col(row_count) if isinstance(row_count, str) else row_count
    current_count = coalesce(F.sum(when(col("lag") == 0, row_count)), lit(0))
    baseline_count = when((col("lag") > 0) & (row_count > 0), row_count)
    history_days = count(baseline_count)
    mean_rows = avg(baseline_count)
    return struct(
        current_count.alias("row_count"),
        history_days.cast("int").alias("history_days"),
        mean_rows.alias("mean_rows"),
        rules.volume_ratio(current_count, history_days, mean_rows).alias("ratio"),
    )


def explode_lookback_window(
    daily: DataFrame, lookback_days: Column | int = limits.LOOKBACK_DAYS
) -> DataFrame:
    """Explode each row to its own date (``lag`` 0) and every later date whose lookback window includes it."""
    lags = explode(sequence(lit(0), lit(lookback_days)))
    return daily.withColumn("lag", lags).withColumn("dt", date_add("dt", col("lag")))


def volume_on(
    daily: DataFrame, day: date, lookback_days: Column | int = limits.LOOKBACK_DAYS
) -> DataFrame:
    """Return each table's ``volume`` on the given day."""
    lag = col("lag")
    count_in_window = when((lag == 0) | (lag <= lookback_days), col("row_count"))
    lagged = daily.withColumn("lag", datediff(lit(day), "dt"))
    return lagged.groupBy(*TABLE_KEY).agg(
        aggregate_volume(count_in_window).alias("volume")
    )


def volume_by_day(
    daily: DataFrame, lookback_days: int = limits.LOOKBACK_DAYS
) -> DataFrame:
    """Return each table's ``volume`` for every day that has an input row or a baseline.

    To include additional days, pass rows with a ``row_count`` of 0.
    """
    max_lag = when(col("row_count") > 0, lookback_days).otherwise(0)
    # With only a row or two per day, each table fits in one task. Repartition first to avoid shuffling exploded rows.
    exploded = explode_lookback_window(daily.repartition(*TABLE_KEY), max_lag)
    return exploded.groupBy(*TABLE_KEY, "dt").agg(aggregate_volume().alias("volume"))


def whole_table_volumes(
    daily: DataFrame,
    table_sizes: DataFrame,
    today: date,
    lookback_days: Column | int = limits.LOOKBACK_DAYS,
) -> DataFrame:
    """Return a ``volume`` comparing each table's total row count with its daily mean.

    The mean covers the start of the lookback window onwards, including future dates.
    """
    baseline = daily.where(datediff(lit(today), "dt") <= lookback_days).withColumn(
        "lag", lit(1)
    )
    return (
        union_all([baseline, table_sizes.withColumn("lag", lit(0))])
        .groupBy(*TABLE_KEY)
        .agg(aggregate_volume().alias("volume"))
    )


def attribute_drift(
    df: DataFrame,
    date_column: str,
    segment_column: str,
    period: Period,
    lookback_days: int = limits.LOOKBACK_DAYS,
) -> DataFrame:
    """Compare each segment's row count with its share of the baseline mean on days with a drop or spike."""
    filtered = df.where(
        within_days(df, date_column, *extend_by_lookback(period, lookback_days))
    )
    grouped = filtered.groupBy(day_of(df, date_column).alias("dt"), segment_column)
    segment_counts = checkpoint(grouped.agg(count("*").alias("row_count")))

    totals = segment_counts.groupBy("dt").agg(F.sum("row_count").alias("row_count"))
    volumes = (
        explode_lookback_window(totals, lookback_days)
        .groupBy("dt")
        .agg(aggregate_volume().alias("volume"))
    )
    verdicts = volumes.select(
        "dt",
        "volume.history_days",
        rules.volume_verdict(col("volume.ratio")).alias("verdict"),
    )
    anomalous_days = verdicts.where(
        col("dt").between(*period) & col("verdict").isin("drop", "spike")
    )

    lag, row_count = col("lag"), col("row_count")
    return (
        explode_lookback_window(segment_counts, lookback_days)
        .join(anomalous_days, "dt")
        .groupBy("dt", segment_column, "verdict")
        .agg(
            F.sum(when(lag == 0, row_count).otherwise(0)).alias("row_count"),
            (
                F.sum(when(lag > 0, row_count).otherwise(0)) / F.max("history_days")
            ).alias("expected_rows"),
        )
        .withColumn("difference", row_count - col("expected_rows"))
    )


def restate_verdicts(
    df: DataFrame,
    date_column: str,
    load_column: str,
    period: Period,
    lookback_days: int = limits.LOOKBACK_DAYS,
) -> DataFrame:
    """Compare each day's verdict as of its cutoff time with its verdict including late-arriving rows."""
    # A row is first visible to the daily check with the earliest cutoff at or after its load time.
    first_seen_by = date_add(
        last_closed_day(timestamp_micros(unix_micros(load_column) - 1)), 1
    )
    filtered = df.where(
        within_days(df, date_column, *extend_by_lookback(period, lookback_days))
    )
    counts = filtered.groupBy(
        day_of(df, date_column).alias("dt"), first_seen_by.alias("first_seen_by")
    ).count()

    date_spine = df.sparkSession.range(1).select(explode_days(period).alias("dt"))
    lagged = union_all(
        [explode_lookback_window(counts, lookback_days), date_spine]
    ).where(col("dt").between(*period))
    count_at_cutoff = F.sum(when(col("first_seen_by") <= col("dt"), col("count")))
    counts_by_lag = lagged.groupBy("dt", "lag").agg(
        count_at_cutoff.alias("known"), F.sum("count").alias("total")
    )
    volumes = counts_by_lag.groupBy("dt").agg(
        aggregate_volume("known").alias("first"),
        aggregate_volume("total").alias("final"),
    )
    verdicts = volumes.select(
        "dt",
        col("first.row_count").alias("first_rows"),
        rules.volume_verdict(col("first.ratio")).alias("first_verdict"),
        col("final.row_count").alias("final_rows"),
        rules.volume_verdict(col("final.ratio")).alias("final_verdict"),
    )
    return verdicts.withColumn("restated", col("first_verdict") != col("final_verdict"))


def with_day_rank(daily: DataFrame) -> DataFrame:
    """Add ``day_rank``, numbering each table's days from 1 in ascending date order."""
    return daily.withColumn(
        "day_rank", row_number().over(Window.partitionBy(*TABLE_KEY).orderBy("dt"))
    )
