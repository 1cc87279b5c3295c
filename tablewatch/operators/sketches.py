"""Approximate profiling with mergeable sketches. All rows are scanned, but only fixed-size summaries are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    call_function,
    col,
    count,
    count_if,
    create_map,
    date_add,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tablewatch import limits
from tablewatch.frames import (
    create_local_df,
    join_lookup,
    checkpoint_and_measure,
    melt,
    union_all,
)
from tablewatch.functions import rules, values
from tablewatch.functions.clock import Period, day_of, explode_days
from tablewatch.operators import columns, frequencies, profile
from tablewatch.operators.distribution import (
    MOMENTS,
    unpivot_numeric_columns,
    with_pooled_moments,
)
from tablewatch.sources.warehouse import Table

# An HLL sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_BITS = 14
# A KLL sketch of this size has a rank error below 0.3% at 99% confidence.
QUANTILE_SIZE = 1000
# A frequent-items sketch with this many counters has a count error below 0.05% of its input size.
TRACKED_VALUES = 6000
VALUE_SHARDS = 16
MERGE_SHARDS = 512


def approximate_profiles(tables: Sequence[Table]) -> DataFrame:
    """Profile columns in a single scan.

    Cardinality and quartiles are approximate, top values are null, and all other statistics are exact. Partial
    sketches are merged in two stages so that no single task receives the sketches of the whole cluster.
    """
    shard = {"shard": spark_partition_id() % MERGE_SHARDS}
    summaries = columns.aggregate_columns(tables, _mergeable_summary, shard).select(
        "column_id", "row_count", "value.*"
    )
    empty_summaries = columns.ids(tables).withColumns(
        {"row_count": lit(0), "size": lit(0)}
    )
    quartiles = when(
        count("ranks") > 0, _quartiles(kll_merge_agg_double("ranks", QUANTILE_SIZE))
    )
    merged = (
        with_pooled_moments(union_all([summaries, empty_summaries]), ["column_id"])
        .groupBy("column_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(col("row_count") - col("size")).alias("null_count"),
            least(hll_sketch_estimate(hll_union_agg("distinct")), F.sum("size")).alias(
                "cardinality"
            ),
            *(F.max(name).alias(name) for name in MOMENTS),
            quartiles[0].alias("p25"),
            quartiles[1].alias("p75"),
        )
    )
    return profile.assemble_profiles(tables, [merged])


def approximate_top_values(
    df: DataFrame, column_names: Sequence[str], k: int = frequencies.TOP_VALUES
) -> DataFrame:
    """Return each column's top ``k`` values, with ``value_rank``, ``value_text`` and an estimated ``frequency``.

    Values are sharded by hash, with one sketch per shard. A sketch returns no items when there are no heavy hitters,
    so each shard also emits its minimum value with a count of 1, which in that case is within the error bound.
    """
    unpivoted = melt(
        df, {name: values.value_key(df.schema[name]) for name in column_names}
    ).where(col("value").isNotNull())
    sketch = call_function("approx_top_k", col("value"), lit(k), lit(TRACKED_VALUES))
    fallback = struct(F.min("value").alias("item"), lit(1).cast("long").alias("count"))
    shards = unpivoted.groupBy(
        "column_name", pmod(F.hash("value"), max(VALUE_SHARDS, k))
    )
    candidates = shards.agg(array_append(sketch, fallback).alias("offers")).select(
        "column_name", inline("offers")
    )
    value_counts = candidates.groupBy("column_name", col("item").alias("value")).agg(
        F.max("count").alias("frequency")
    )
    dtypes = create_map(
        *(
            lit(text)
            for name in column_names
            for text in (name, df.schema[name].dataType.simpleString())
        )
    )
    top_values = frequencies.top_k_values(value_counts, ["column_name"], k)
    return top_values.withColumn(
        "value_text", values.format_value_key(col("value"), dtypes[col("column_name")])
    ).drop("value")


def daily_distinct_sketches(
    df: DataFrame, date_column: str, column_names: Sequence[str]
) -> DataFrame:
    """Return the exact ``value_count`` and an HLL ``sketch`` of distinct values per ``dt`` and ``column_name``."""
    return _daily_sketches(
        df,
        date_column,
        {name: _distinct_sketch(df.schema[name]) for name in column_names},
    )


def rolling_cardinality(
    sketches: DataFrame,
    column_names: Sequence[str],
    period: Period,
    windows: Sequence[int],
) -> DataFrame:
    """Return ``value_count`` and ``approx_cardinality`` for each day, column and window ending on that day."""
    window_days = explode(lit(list(windows))).alias("window_days")
    window_end = explode(sequence("dt", date_add("dt", col("window_days") - 1)))
    exploded = (
        sketches.where(col("column_name").isin(*column_names))
        .select("*", window_days)
        .withColumn("dt", window_end)
    )
    tracked_columns = create_local_df(
        sketches.sparkSession, [(name,) for name in column_names], "column_name string"
    )
    date_spine = tracked_columns.select("*", window_days).withColumns(
        {"dt": explode_days(period), "value_count": lit(0)}
    )
    return (
        union_all([exploded.where(col("dt").between(*period)), date_spine])
        .groupBy("dt", "column_name", "window_days")
        .agg(
            F.sum("value_count").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_cardinality"),
        )
    )


def rolling_fence_counts(
    df: DataFrame,
    date_column: str,
    column_names: Sequence[str],
    lookback_days: int = limits.LOOKBACK_DAYS,
) -> DataFrame:
    """Count each day's outliers, using IQR fences from the approximate quartiles of the preceding days."""
    keys = ["dt", "column_name"]
    sketches = {
        name: kll_sketch_agg_double(values.as_number(df.schema[name]), QUANTILE_SIZE)
        for name in column_names
    }
    daily = _daily_sketches(df, date_column, sketches).where(col("value_count") > 0)
    exploded = daily.withColumn(
        "dt", explode(sequence(date_add("dt", 1), date_add("dt", lookback_days)))
    )
    baselines = exploded.groupBy(*keys).agg(
        F.sum("value_count").alias("baseline_count"),
        _quartiles(kll_merge_agg_double("sketch", QUANTILE_SIZE)).alias("quartiles"),
    )
    p25 = col("quartiles")[0]
    p75 = col("quartiles")[1]
    lower, upper = rules.fences(p25, p75)
    estimates = {
        "approx_p25": p25,
        "approx_p75": p75,
        "lower_fence": lower,
        "upper_fence": upper,
    }
    # KLL sketches are non-deterministic. Checkpoint the fences so that a recomputed task uses the same values.
    fences = checkpoint_and_measure(baselines.withColumns(estimates).drop("quartiles"))

    value = col("value")
    unpivoted = unpivot_numeric_columns(
        df, column_names, [day_of(df, date_column).alias("dt")]
    ).where(value.isNotNull())
    is_outlier = (value < values.nan_as_null("lower_fence")) | (
        value > col("upper_fence")
    )
    return (
        join_lookup(unpivoted, fences, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            *(first(name).alias(name) for name in ("baseline_count", *estimates)),
            count_if(is_outlier).alias("outlier_count"),
        )
    )


def _daily_sketches(
    df: DataFrame, date_column: str, sketches: dict[str, Column]
) -> DataFrame:
    """Compute a value count and sketch per day and column.

    Aggregate before unpivoting to keep the group count low: Spark falls back to sort-based aggregation once a task
    holds more than 128 groups of sketches.
    """
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(values.present(df.schema[name])).alias("value_count"),
            sketch.alias("sketch"),
        )
        for name, sketch in sketches.items()
    )
    grouped = df.where(values.column(date_column).isNotNull()).groupBy(
        day_of(df, date_column).alias("dt")
    )
    return grouped.agg(array(*summaries).alias("summaries")).select(
        "dt", inline("summaries")
    )


def _mergeable_summary(field: StructField) -> Column:
    """Build a struct of partial aggregates for a column that can be merged across shards."""
    is_numeric = values.is_numeric(field.dataType)
    numeric_value = values.as_number(field) if is_numeric else lit(None).cast("double")
    moments = {"centre": avg, "spread": var_pop, "low": F.min, "high": F.max}
    quantile_sketch = when(
        count(numeric_value) > 0, kll_sketch_agg_double(numeric_value, QUANTILE_SIZE)
    )
    return struct(
        count(values.present(field)).alias("size"),
        _distinct_sketch(field).alias("distinct"),
        (quantile_sketch if is_numeric else lit(None).cast("binary")).alias("ranks"),
        *(
            (agg_func(numeric_value) if is_numeric else numeric_value).alias(name)
            for name, agg_func in moments.items()
        ),
    )


def _distinct_sketch(field: StructField) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch supports few types and ignores empty strings."""
    hashed = when(
        values.present(field).isNotNull(), xxhash64(values.to_hashable(field))
    )
    return hll_sketch_agg(hashed, DISTINCT_BITS)


def _quartiles(sketch: Column) -> Column:
    return kll_sketch_get_quantile_double(sketch, lit([0.25, 0.75]))
