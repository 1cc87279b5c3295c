"""Warehouse-wide volume checks based on load events, without scanning the tables themselves.

Load events are first aggregated to one row per table and day. The rows per table are then bounded by the number of
days, regardless of load frequency, so per-table windows and arrays are safe.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    inline,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tablewatch import limits
from tablewatch.frames import union_all
from tablewatch.functions import rules, wording
from tablewatch.functions.clock import Period, explode_days, within_days
from tablewatch.operators import registry, volume
from tablewatch.sources.warehouse import TABLE_KEY


def daily_volumes(loads: DataFrame) -> DataFrame:
    """Sum the rows loaded per table and day, deduplicating events and ignoring empty, failed and undated loads."""
    valid_loads = loads.where((col("rows_added") > 0) & col("dt").isNotNull())
    deduplicated = valid_loads.select(
        "load_id", *TABLE_KEY, "dt", "rows_added"
    ).distinct()
    return deduplicated.groupBy(*TABLE_KEY, "dt").agg(
        F.sum("rows_added").alias("row_count")
    )


def check_registered_volumes(
    monitors: DataFrame, loads: DataFrame, day: date
) -> DataFrame:
    """Return each registered table's volume, verdict, severity and description for ``day``, using per-table limits."""
    table_limits = registry.fill_default_limits(monitors)
    period = volume.extend_by_lookback(
        (day, day), registry.max_lookback_days(table_limits)
    )
    daily = table_limits.join(
        daily_volumes(loads.where(within_days(loads, "dt", *period))), TABLE_KEY, "left"
    )
    lookback = col("lookback_days")
    ratio = col("volume.ratio")
    verdict = rules.volume_verdict(ratio, col("drop_fraction"), col("spike_ratio"))
    description = wording.format_volume_anomaly(verdict, col("volume"), lookback)
    volumes = table_limits.join(volume.volume_on(daily, day, lookback), TABLE_KEY)
    return volumes.select(
        *TABLE_KEY,
        "volume.*",
        verdict.alias("verdict"),
        rules.volume_severity(verdict).alias("severity"),
        description.alias("description"),
    )


def replay_volumes(
    loads: DataFrame, period: Period, lookback_days: int = limits.LOOKBACK_DAYS
) -> DataFrame:
    """Compute ``volume`` on each day of the period for every table with a load event."""
    daily = daily_volumes(
        loads.where(
            col("dt").between(*volume.extend_by_lookback(period, lookback_days))
        )
    )
    date_spine = (
        loads.select(*TABLE_KEY)
        .distinct()
        .withColumns({"dt": explode_days(period), "row_count": lit(0)})
    )
    return volume.volume_by_day(daily.unionByName(date_spine), lookback_days).where(
        col("dt").between(*period)
    )


def replay_with_clean_baseline(
    loads: DataFrame, period: Period, lookback_days: int = limits.LOOKBACK_DAYS
) -> DataFrame:
    """Replay volumes like ``replay_volumes``, but exclude anomalous days from later baseline means.

    Each verdict depends on earlier ones, so a table's days are processed sequentially, as one array with an element
    for each day of the period.
    """

    def evaluate_volume(history: Column, row_count: Column) -> Column:
        def accumulate(acc: Column, daily_count: Column) -> Column:
            return struct(
                (acc["days"] + (daily_count > 0).cast("int")).alias("days"),
                (acc["rows"] + daily_count).alias("rows"),
            )

        def finalize(acc: Column) -> Column:
            days = acc["days"]
            mean = try_divide(acc["rows"], acc["days"])
            verdict = rules.volume_verdict(rules.volume_ratio(row_count, days, mean))
            return struct(
                days.alias("history_days"),
                mean.alias("mean_rows"),
                verdict.alias("verdict"),
            )

        initial = struct(lit(0).alias("days"), lit(0).cast("long").alias("rows"))
        return aggregate(history, initial, accumulate, finalize)

    def update_baseline(baseline: Column, row_count: Column) -> Column:
        verdict = evaluate_volume(
            F.slice(baseline, -lookback_days, lookback_days), row_count
        )["verdict"]
        return array_append(
            baseline, when(verdict.isin("drop", "spike"), 0).otherwise(row_count)
        )

    empty_history = array_repeat(lit(0).cast("long"), lookback_days)
    baselines = _count_arrays(loads, period).withColumn(
        "accepted", aggregate("counts", empty_history, update_baseline)
    )
    daily = baselines.select(
        *TABLE_KEY, "accepted", posexplode("counts").alias("day", "row_count")
    )
    evaluation = evaluate_volume(
        F.slice("accepted", col("day") + 1, lookback_days), col("row_count")
    )
    dt = date_add(lit(period[0]), col("day")).alias("dt")
    return daily.select(*TABLE_KEY, dt, "row_count", inline(array(evaluation)))


def stale_tables(monitors: DataFrame, loads: DataFrame, day: date) -> DataFrame:
    """Return registered tables with no rows loaded for ``day``.

    A table is overdue if its current gap is at least as long as every previous gap between loads.
    """
    load_days = (
        loads.where((col("rows_added") > 0) & (col("dt") <= day))
        .select(*TABLE_KEY, "dt")
        .distinct()
    )
    gap = datediff("dt", lag("dt").over(Window.partitionBy(*TABLE_KEY).orderBy("dt")))
    load_stats = (
        load_days.withColumn("gap", gap)
        .groupBy(*TABLE_KEY)
        .agg(F.max("dt").alias("last_dt"), F.max("gap").alias("longest_gap"))
    )
    stale = (
        monitors.select(*TABLE_KEY)
        .join(load_stats, TABLE_KEY, "left")
        .where(~col("last_dt").eqNullSafe(day))
    )
    days_since_load = datediff(lit(day), "last_dt")
    is_overdue = coalesce(days_since_load >= col("longest_gap"), lit(True))
    return stale.select(
        *TABLE_KEY,
        "last_dt",
        days_since_load.alias("silent_days"),
        "longest_gap",
        is_overdue.alias("is_overdue"),
    )


def _count_arrays(loads: DataFrame, period: Period) -> DataFrame:
    """Build ``counts``, the period's daily row counts in date order, for every table with a load event."""
    daily = union_all(
        [
            daily_volumes(loads.where(col("dt").between(*period))),
            loads.select(*TABLE_KEY).distinct(),
        ]
    )
    entries = collect_list(when(col("dt").isNotNull(), struct("dt", "row_count")))
    by_day = daily.groupBy(*TABLE_KEY).agg(map_from_entries(entries).alias("by_day"))
    dates = sequence(lit(period[0]), lit(period[1]))
    counts = transform(
        dates, lambda day: coalesce(try_element_at("by_day", day), lit(0))
    )
    return by_day.select(*TABLE_KEY, counts.alias("counts"))
