"""Skew-resistant window operations over each key's ordered rows.

A window partitioned by table would send all rows of a hot key to a single task. Instead, the n rows are
range-partitioned at sampled boundaries into about sqrt(n) slices. Slices are processed in parallel, and only one or two
rows per slice are passed to the next. Because the boundaries follow the data distribution, neither a hot key nor a
burst at one timestamp produces a large slice, and most keys fall within a single slice.

``order`` is always ascending and must break any ties that affect the result. The input is read more than once, so
checkpoint it if it is expensive to compute.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewatch.frames import union_all
from tablewatch.functions.values import TIMESTAMP_FORMAT_OPTIONS, evaluate_once

MIN_SLICED_ROWS = 1000
MAX_SLICES = 32_768

Order = Sequence[Column | str]


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, value: Column
) -> DataFrame:
    """Add column ``name`` with ``value`` from the previous row of the same key. ``value`` must never be null."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    lagged = df.withColumn("_slice", slice_number(df, keys, order)).withColumns(
        {
            name: lag(value).over(slice_window),
            "_closes": lead("_slice").over(slice_window).isNull(),
        }
    )
    is_boundary = col(name).isNull() | col("_closes")
    boundary_rows = lagged.where(is_boundary).withColumn(
        name, coalesce(name, lag(value).over(key_window))
    )
    return (
        lagged.where(~is_boundary).unionByName(boundary_rows).drop("_slice", "_closes")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add the running sum, minimum or maximum of each of ``values``, including the current row if ``inclusive``.

    Each slice is seeded with one extra row that holds the aggregate of the key's preceding slices.
    """
    sliced = df.withColumns({"_slice": slice_number(df, keys, order), **values})
    totals = sliced.groupBy(*keys, "_slice").agg(
        *(aggregate(name).alias(name) for name in values)
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = totals.withColumns(
        {
            "_is_row": lit(False),
            **{name: aggregate(name).over(preceding) for name in values},
        }
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_is_row", *order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    seeded = union_all([sliced.withColumn("_is_row", lit(True)), seeds])
    running = seeded.withColumns(
        {name: aggregate(name).over(running_window) for name in values}
    )
    return running.where("_is_row").drop("_slice", "_is_row")


def first_rows(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``place``. Here ``order`` may be descending.

    No slicing is needed: Spark applies a limit on ``row_number`` in every map task first, so a hot key shuffles only
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def slice_number(df: DataFrame, keys: Sequence[str], order: Order) -> Column:
    """Return the number of sampled boundaries at or before a row. Within a key, it is non-decreasing in ``order``.

    The boundaries are embedded in the plan as literals, so a retried task assigns its rows to the same slices.
    """
    row_count = df.count()
    if row_count < MIN_SLICED_ROWS:
        return lit(0)
    sort_key = struct(xxhash64(*keys), *order)
    sample = df.select(sort_key.alias("cut")).sample(
        min(math.isqrt(row_count), MAX_SLICES) / row_count, seed=0
    )
    bounds_df = sample.agg(sort_array(collect_list("cut")).alias("cuts"))
    bounds_json, num_bounds = bounds_df.select(
        to_json("cuts", TIMESTAMP_FORMAT_OPTIONS), size("cuts")
    ).first()
    bounds = from_json(lit(bounds_json), bounds_df.schema["cuts"].dataType)
    step_sizes = lit([2**bit for bit in range(num_bounds.bit_length(), -1, -1)])

    def binary_search(row_key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds, index + step - 1) <= row_key, index + step
            ).otherwise(index)

        return F.aggregate(step_sizes, lit(0), advance)

    return evaluate_once(sort_key, binary_search)
