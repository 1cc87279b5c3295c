"""Compute exact moments and quantiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task. This module uses iterative histogram
refinement instead. The first pass builds a coarse histogram, which gives the moments and the bucket containing the
target rank. Each later pass refines only that bucket, until it is small enough to count value by value. Only
histograms are shuffled. Two or three passes are enough for millions of values per group, and four for trillions.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_set,
    create_map,
    explode,
    greatest,
    lead,
    least,
    lit,
    nanvl,
    rint,
    sqrt,
    stddev_samp,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from tablewatch.frames import checkpoint_with, join_lookup, melt, union_all
from tablewatch.functions.values import as_number

QUARTILES = {"p25": 0.25, "p75": 0.75}
MOMENTS = ("value_count", "mean", "std", "min_val", "max_val")
# A refinement histogram has at most FAN_OUT buckets, and at most one per REDUCTION_FACTOR unweighted values in a group.
FAN_OUT = 65_536
REDUCTION_FACTOR = 32


def unpivot_numeric_columns(
    df: DataFrame, names: Sequence[str], keep_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot the named columns into ``keep_cols``, ``column_name`` and a double ``value`` (null if missing)."""
    return melt(df, {name: as_number(df.schema[name]) for name in names}, keep_cols)


def moment_aggregates(value: Column | str = "value") -> list[Column]:
    """Return the aggregate expressions for ``MOMENTS``, for use when no quantiles are needed."""
    agg_fns = (F.count, avg, stddev_samp, F.min, F.max)
    return [
        agg_fn(value).alias(name) for agg_fn, name in zip(agg_fns, MOMENTS, strict=True)
    ]


def coarse_bucket(value: Column, bits: int = 8) -> Column:
    """Round a double to its leading ``bits`` bits, giving a bucket ID that preserves order at every magnitude.

    Uses Veltkamp splitting, which costs three operations. The value is scaled down first to prevent overflow.
    """
    scaled = value * 2.0**-64
    product = scaled * (2.0 ** (53 - bits) + 1)
    return nanvl(product - (product - scaled), value)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    only: Callable[[Collection], DataFrame] | None = None,
    fan_out: int = FAN_OUT,
    weighted: bool = False,
) -> DataFrame:
    """Compute ``MOMENTS`` and linearly interpolated ``quantiles`` of ``value`` for each group with non-null values.

    ``df`` is scanned several times, so it must be deterministic. If the last key identifies a table's columns,
    ``only`` can return the values for a subset of them, so that later passes skip columns that are already resolved.
    If ``weighted``, each row has a ``frequency`` and represents that many equal values. Nulls are ignored.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    is_unresolved = col("quantile").isNull()
    non_null_df = df.where(value.isNotNull())
    size = F.sum("frequency") if weighted else F.count("*")
    if weighted:
        buckets = _histogram(non_null_df, keys, coarse_bucket(value), size)
        buckets = buckets.withColumn(
            "value_count", F.sum("size").over(Window.partitionBy(*keys))
        )
        pass_results = [weighted_moments(non_null_df, keys)]
    else:
        bucket_stats = [avg(value).alias("centre"), var_pop(value).alias("spread")]
        buckets = with_pooled_moments(
            _histogram(non_null_df, keys, coarse_bucket(value), size, *bucket_stats),
            keys,
        )
        pass_results = []
    targets = buckets.withColumn("share", explode(lit(list(quantiles.values()))))
    buckets = targets.withColumn("position", col("share") * (col("value_count") - 1))

    pending = collect_set(when(is_unresolved, col(keys[-1]) if only else lit(True)))
    reduced_count = greatest(
        ceil(col("value_count") / REDUCTION_FACTOR), lit(REDUCTION_FACTOR * 2)
    )
    # Weighted input is already aggregated, so a full histogram costs less than an extra pass.
    max_buckets = lit(fan_out) if weighted else least(reduced_count, lit(fan_out))
    fine_bucket = when(col("size") <= max_buckets, value).otherwise(
        rint((value - low) / (high - low) * max_buckets)
    )
    while True:
        brackets, metrics = checkpoint_with(
            _locate_quantile_buckets(buckets), pending=pending
        )
        pass_results.append(brackets.rows)
        if not metrics["pending"]:
            break
        unresolved = brackets.where(is_unresolved)
        candidates = only(metrics["pending"]) if only else df
        if only and len(keys) > 1:
            candidates = candidates.where(
                _within_bracket_range(unresolved.rows, keys[-1])
            )
        # Quantiles in the same bracket share one histogram.
        ranges = replace(
            unresolved,
            rows=unresolved.rows.select(
                *keys, "low", "high", "size", "value_count"
            ).distinct(),
        )
        in_range_df = (
            join_lookup(candidates, ranges, keys)
            .where(value.between(low, high))
            .withColumn("bracket", low)
        )
        target_ranks = unresolved.select(
            *keys, low.alias("bracket"), "share", "position", "value_count"
        )
        buckets = join_lookup(
            _histogram(in_range_df, [*keys, "bracket"], fine_bucket, size),
            target_ranks,
            [*keys, "bracket"],
        )

    quantile_aggs = (
        F.max(when(col("share") == prob, col("quantile"))).alias(name)
        for name, prob in quantiles.items()
    )
    return (
        union_all(pass_results)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in MOMENTS), *quantile_aggs)
    )


def weighted_moments(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``MOMENTS`` and ``cardinality`` from one ``frequency`` row per group and distinct non-null ``value``.

    Spark has no weighted variance, and sums of squares lose precision when values are far from zero. Values of equal
    frequency need no weights, so each frequency class is aggregated with ``var_pop`` and the few classes are pooled.
    """
    class_stats = frequencies.groupBy(*keys, "frequency").agg(
        F.count("*").alias("members"),
        F.sum("frequency").alias("size"),
        avg("value").alias("centre"),
        var_pop("value").alias("spread"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    pooled = with_pooled_moments(class_stats, keys).groupBy(*keys)
    return pooled.agg(
        *(F.max(name).alias(name) for name in MOMENTS),
        F.sum("members").alias("cardinality"),
    )


def with_pooled_moments(partial_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's ``MOMENTS``, pooled from partial stats: size, centre (mean), spread (variance), low and high."""
    window = Window.partitionBy(*keys)
    size = col("size")
    partial_mean = col("centre")
    count = F.sum(size).over(window)
    low = F.min("low").over(window)
    high = F.max("high").over(window)
    mean = when(low == high, low).otherwise(
        try_divide(F.sum(size * partial_mean).over(window), count)
    )
    totals = partial_stats.withColumns(
        {"value_count": count, "mean": mean, "min_val": low, "max_val": high}
    )
    delta = partial_mean - col("mean")
    sum_squares = F.sum(size * (col("spread") + delta * delta)).over(window)
    # An infinite value makes the sum NaN, which the rules would treat as an unknown deviation instead of a huge one.
    sum_squares = when(col("min_val") == col("max_val"), 0.0).otherwise(
        nanvl(sum_squares, lit(math.inf))
    )
    return totals.withColumn(
        "std", sqrt(try_divide(sum_squares, col("value_count") - 1))
    )


def interpolate(low: Column, high: Column, fraction: Column | float) -> Column:
    """Interpolate linearly from ``low`` to ``high``. The result is exact if ``fraction`` is 0 or the bounds match."""
    fraction = lit(fraction)
    return when((fraction == 0) | (low == high), low).otherwise(
        low + (high - low) * fraction
    )


def _histogram(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    size: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each bucket's size, range, count of preceding values (``before``) and next value (``follows``)."""
    buckets = df.groupBy(*keys, bucket.alias("bucket")).agg(
        size.alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *extra_aggs,
    )
    window = Window.partitionBy(*keys).orderBy("low")
    running_total = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return buckets.withColumns(
        {"before": running_total - col("size"), "follows": lead("low").over(window)}
    )


def _within_bracket_range(brackets: DataFrame, column_key: str) -> Column:
    """Return whether a value lies within the range of its column's brackets across all groups.

    A column's groups tend to have similar quantiles, so this drops most values before the far costlier multi-key join.
    """
    ranges = (
        brackets.groupBy("share", column_key)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .collect()
    )

    def lookup_bound(prob: float, bound: str) -> Column:
        entries = (
            lit(row[field])
            for row in ranges
            if row.share == prob
            for field in (column_key, bound)
        )
        return try_element_at(create_map(*entries), col(column_key))

    in_range = lit(False)
    for prob in {row.share for row in ranges}:
        in_range |= col("value").between(
            lookup_bound(prob, "low"), lookup_bound(prob, "high")
        )
    return in_range


def _locate_quantile_buckets(buckets: DataFrame) -> DataFrame:
    """Find each ``position``'s bucket and offset within it, and the ``quantile`` if the bucket bounds determine it."""
    position, size, low, high = (
        col(name) for name in ("position", "size", "low", "high")
    )
    matched_df = buckets.withColumn("position", position - col("before")).where(
        (position >= 0) & (position < size)
    )
    end_offset = position - (size - 1)
    quantile = when(
        end_offset >= 0, interpolate(high, col("follows"), end_offset)
    ).when(low == high, low)
    return matched_df.withColumn("quantile", quantile).drop(
        "bucket", "before", "follows", "centre", "spread"
    )
