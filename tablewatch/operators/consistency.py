"""Detect issues that null rate, outlier and volume checks miss: orphan keys, spelling variants and load delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    unix_micros,
    when,
    xxhash64,
)

from tablewatch.frames import checkpoint, join_lookup, checkpoint_and_measure
from tablewatch.functions.clock import utc_day
from tablewatch.functions.values import column, type_family, typed_key
from tablewatch.operators import columns, distribution, frequencies
from tablewatch.sources.warehouse import Table

DELAY_QUANTILES = {"median_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def count_orphan_keys(
    child: Table, key: str, parent: Table, parent_key: str | None = None
) -> DataFrame:
    """Return one row counting the child's non-null ``key`` values missing from the parent, and the affected rows.

    The child is aggregated by key before the join, so a hot key contributes only one row.
    """
    child_counts = child.rows.groupBy(column(key).alias("key")).count().dropna()
    parent_df = parent.rows.select(
        column(parent_key or key).alias("key"), lit(True).alias("known")
    ).distinct()
    is_orphan = col("known").isNull()
    counts = child_counts.join(parent_df, "key", "left").agg(
        lit(key).alias("column_name"),
        lit(parent.name).alias("parent_table"),
        coalesce(F.sum("count"), lit(0)).alias("linked_rows"),
        coalesce(F.sum(when(is_orphan, col("count"))), lit(0)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    return child.label(counts)


def find_spelling_variants(tables: Sequence[Table]) -> DataFrame:
    """Find strings that differ from a more common value in their column only by case or surrounding whitespace.

    Each variant has its ``frequency`` and the ``usual_value``: the most frequent spelling, or the smallest on a tie.
    The first scan shuffles only hashes. Strings are then fetched for the few groups that have multiple spellings.
    """
    string_tables = [
        table.only(
            field.name
            for field in table.rows.schema
            if type_family(field.dataType) == "string"
        )
        for table in tables
    ]
    normalized = lower(btrim("value", lit(" \t\r\n")))
    value_hash = xxhash64("value")
    values_df = (
        columns.unpivot_columns(string_tables, lambda *_: True, typed_key, "string")
        .dropna()
        .withColumn("digest", xxhash64(normalized))
    )
    groups = values_df.groupBy("column_id", "digest").agg(
        (F.min(value_hash) != F.max(value_hash)).alias("is_mixed")
    )
    candidates = join_lookup(
        values_df,
        checkpoint_and_measure(groups.where("is_mixed")),
        ["column_id", "digest"],
        "left_semi",
    )
    value_counts = candidates.groupBy("column_id", "value").agg(
        count("*").alias("frequency")
    )
    keys = ["column_id", "folded"]
    spellings = checkpoint(value_counts.withColumn("folded", normalized))
    top_values = frequencies.top_k_values(spellings, keys, count=1).select(
        *keys,
        col("value").alias("usual_value"),
        col("frequency").alias("usual_frequency")
    )
    variants = join_lookup(spellings, checkpoint_and_measure(top_values), keys).where(
        col("value") != col("usual_value")
    )
    return columns.with_column_metadata(variants.drop("folded"), string_tables)


def compute_load_delays(df: DataFrame, time_column: str, load_column: str) -> DataFrame:
    """Compute exact quantiles of the delay in seconds from event time to load time, per UTC load day."""
    delay = (unix_micros(column(load_column)) - unix_micros(column(time_column))) / 1e6
    delays_df = df.select(
        utc_day(column(load_column)).alias("load_dt"), delay.alias("value")
    )
    summary = distribution.summarize(delays_df, ["load_dt"], DELAY_QUANTILES)
    return summary.select("load_dt", "value_count", *DELAY_QUANTILES)
