"""Duplicate row and key detection. Partial aggregation before each shuffle keeps heavily duplicated rows cheap."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from tablewatch import limits
from tablewatch.frames import join_lookup, checkpoint_and_measure, union_all
from tablewatch.functions.clock import day_of
from tablewatch.functions.values import column, to_groupable
from tablewatch.operators import volume
from tablewatch.operators.columns import Groups
from tablewatch.sources.warehouse import Table


def key_counts(
    df: DataFrame,
    key: str,
    ignored_columns: Collection[str] = (),
    by: Groups | None = None,
) -> DataFrame:
    """Compute counts that distinguish exact duplicates from key conflicts, per group or for the whole table.

    ``ignored_columns``, such as a load timestamp, are excluded from the row comparison. Keys are counted first.
    If few are duplicated, as in a healthy table, only their rows are then shuffled and compared in full.
    """
    by = dict(by or {})
    group_keys = by | {"key": to_groupable(df.schema[key])}
    content_fields = [
        field
        for field in df.schema
        if field.name != key and field.name not in ignored_columns
    ]
    content_columns = {
        f"content_{index}": to_groupable(field)
        for index, field in enumerate(content_fields)
    }
    all_rows = df.select(
        *(expr.alias(name) for name, expr in (group_keys | content_columns).items())
    )

    has_key = col("key").isNotNull()
    size = col("size")
    versions = col("versions")
    is_invalid = (size > 1) | ~has_key
    invalid_keys = checkpoint_and_measure(
        all_rows.groupBy(*group_keys)
        .agg(F.count("*").alias("size"))
        .where(is_invalid)
        .drop("size")
    )
    candidates = (
        join_lookup(all_rows, invalid_keys, list(group_keys), "left_semi")
        if invalid_keys.is_small
        else all_rows
    )
    row_counts = candidates.groupBy(*all_rows.columns).count()
    key_stats = (
        row_counts.groupBy(*group_keys)
        .agg(F.sum("count").alias("size"), F.count("*").alias("versions"))
        .where(is_invalid)
    )

    totals = all_rows.groupBy(*by).agg(
        F.count("*").alias("total"), lit(0).alias("size"), lit(0).alias("versions")
    )
    singleton_count = F.sum("total") - F.sum(size)
    return (
        union_all([key_stats, totals])
        .groupBy(*by)
        .agg(
            F.sum("total").alias("row_count"),
            (singleton_count + F.sum(versions)).alias("distinct_rows"),
            F.sum(when(~has_key, size)).alias("null_keys"),
            (singleton_count + count_if(has_key)).alias("distinct_keys"),
            count_if(has_key).alias("repeated_keys"),
            count_if(has_key & (versions > 1)).alias("conflicting_keys"),
            greatest(F.max(when(has_key, size)), least(singleton_count, lit(1))).alias(
                "max_rows_per_key"
            ),
        )
    )


def key_check(table: Table, key: str | None = None) -> DataFrame:
    """Return a table's ``key_counts``, labelled with the table name. The key defaults to the first column."""
    key = key or table.rows.columns[0]
    return table.label(
        key_counts(table.rows, key).select(lit(key).alias("key_column"), "*")
    )


def diagnose_spikes(
    df: DataFrame,
    date_column: str,
    key: str,
    ignored_columns: Collection[str] = (),
    lookback_days: int = limits.LOOKBACK_DAYS,
) -> DataFrame:
    """Count rows, distinct rows and distinct keys per day, and classify the ``cause`` of any volume spike.

    The cause is growth if the key count also spiked, and duplication if only the row count did. All null keys count
    as one key.
    """
    counts = key_counts(
        df.where(column(date_column).isNotNull()),
        key,
        ignored_columns,
        {"dt": day_of(df, date_column)},
    )
    metrics = {
        "rows": col("row_count"),
        "versions": col("distinct_rows"),
        "keys": col("distinct_keys") + least("null_keys", lit(1)),
    }
    volume_stats = (
        volume.explode_lookback_window(counts, lookback_days)
        .groupBy("dt")
        .agg(
            *(
                volume.aggregate_volume(count).alias(name)
                for name, count in metrics.items()
            )
        )
        .where(col("rows.row_count") > 0)
    )
    cause = when(col("keys.ratio") > limits.SPIKE_RATIO, "growth").otherwise(
        "duplication"
    )
    return volume_stats.select(
        "dt",
        "rows.row_count",
        col("versions.row_count").alias("distinct_rows"),
        col("keys.row_count").alias("distinct_keys"),
        "rows.ratio",
        col("keys.ratio").alias("key_ratio"),
        when(col("rows.ratio") > limits.SPIKE_RATIO, cause).alias("cause"),
    )
