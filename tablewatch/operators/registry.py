"""Registry of monitored tables: per-table limit overrides and missed profiling runs."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnan,
    lag,
    lit,
    when,
)

from tablewatch.frames import (
    create_local_df,
    join_lookup,
    checkpoint_and_measure,
    union_all,
    unnest,
)
from tablewatch.functions import findings, wording
from tablewatch.functions.clock import Period, utc_day
from tablewatch.limits import Limits
from tablewatch.sources.warehouse import TABLE_KEY, TableName

MONITORS_SCHEMA = (
    "dataset string, table_name string, lookback_days int, null_warning double, null_critical double, "
    "drop_fraction double, spike_ratio double"
)


def is_set(name: str) -> Column:
    """Check whether a table overrides a limit. Null and NaN both mean that the default applies."""
    return col(name).isNotNull() & ~isnan(name)


def limit_or_default(name: str, defaults: Limits = Limits()) -> Column:
    """Return a table's override for a limit, falling back to the default."""
    return when(is_set(name), col(name)).otherwise(getattr(defaults, name))


def fill_default_limits(df: DataFrame, defaults: Limits = Limits()) -> DataFrame:
    """Fill unset values with the default in every column named after a ``Limits`` field."""
    return df.withColumns(
        {name: limit_or_default(name, defaults) for name in asdict(defaults)}
    )


def with_limits(
    df: DataFrame, monitors: DataFrame | None, defaults: Limits
) -> DataFrame:
    """Add a column per ``Limits`` field, using defaults for unregistered tables. Expects few rows per table."""
    if monitors is None:
        return df.withColumns(
            {name: lit(value) for name, value in asdict(defaults).items()}
        )
    return fill_default_limits(
        df.join(monitors.select(*TABLE_KEY, *asdict(defaults)), TABLE_KEY, "left"),
        defaults,
    )


def registry_from_full_names(
    limits: DataFrame, table_names: Sequence[TableName]
) -> DataFrame:
    """Build a registry of the given tables from limits keyed by ``full_name``, which is unsafe to split on dots."""
    tables_df = create_local_df(
        limits.sparkSession,
        dict.fromkeys(table_names),
        "dataset string, table_name string",
    )
    return tables_df.join(limits, wording.full_name() == col("full_name")).drop(
        "full_name"
    )


def max_lookback_days(monitors: DataFrame | None, defaults: Limits = Limits()) -> int:
    """Return the longest lookback any table needs, so that reads can skip older history."""
    max_override = (
        None if monitors is None else monitors.agg(F.max("lookback_days")).first()[0]
    )
    return max(max_override or 0, defaults.lookback_days)


def null_anomalies_by_table_limits(
    profiles: DataFrame, monitors: DataFrame
) -> DataFrame:
    """Detect null-rate anomalies in stored profiles using per-table limits; ``is_custom`` marks overridden limits."""
    overrides = checkpoint_and_measure(
        monitors.select(*TABLE_KEY, "null_warning", "null_critical")
    )
    rates = profiles.select(
        "profile_id",
        *TABLE_KEY,
        findings.select_stats_fields("null_rate").alias("column_stats"),
    )
    detector = findings.null_findings(
        limit_or_default("null_warning"), limit_or_default("null_critical")
    )
    anomalies = unnest(
        join_lookup(rates, overrides, TABLE_KEY, "left"),
        detector,
        "profile_id",
        *overrides.rows.columns,
    )
    is_custom = when(col("severity") == "critical", is_set("null_critical")).otherwise(
        is_set("null_warning")
    )
    return anomalies.withColumn("is_custom", is_custom).drop(
        "null_warning", "null_critical"
    )


def missed_runs(monitors: DataFrame, profiles: DataFrame, period: Period) -> DataFrame:
    """Return one row per gap of consecutive days in the period on which a registered table was not profiled."""
    period_start, period_end = period
    registered = monitors.select(*TABLE_KEY)
    profiled_days = (
        profiles.groupBy(*TABLE_KEY, utc_day("profiled_at").alias("dt"))
        .agg(F.max("profiled_at").alias("profiled_at"))
        .where(col("dt") <= period_end)
        .join(registered, TABLE_KEY, "left_semi")
    )
    # Each gap ends at a profiled day, so add a sentinel day after the period to close any gaps that are still open.
    days = union_all(
        [
            profiled_days,
            registered.withColumn("dt", lit(period_end + timedelta(days=1))),
        ]
    )
    previous_run = lag("profiled_at").over(Window.partitionBy(*TABLE_KEY).orderBy("dt"))
    gap_start = greatest(date_add(utc_day("last_profiled_at"), 1), lit(period_start))
    gap_end = date_sub("dt", 1)
    return (
        days.withColumn("last_profiled_at", previous_run)
        .where(gap_start <= gap_end)
        .select(
            *TABLE_KEY,
            gap_start.alias("first_dt"),
            gap_end.alias("last_dt"),
            (datediff(gap_end, gap_start) + 1).alias("missed_days"),
            (gap_end == period_end).alias("is_open"),
            "last_profiled_at",
        )
    )
