"""Uniform row sampling: every row has the same inclusion probability, even when the row limit applies."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    first,
    inline,
    lit,
    rand,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tablewatch.frames import (
    checkpoint,
    checkpoint_with,
    join_lookup,
    checkpoint_and_measure,
)
from tablewatch.functions import values
from tablewatch.operators import profile
from tablewatch.sources.warehouse import TABLE_KEY, Table

SAMPLE_FRACTION = 0.10
SAMPLE_ROWS = 100_000
FREQUENT_SHARE = 0.001
FIRST_SAMPLE_FACTOR = 3


def random_sample(
    rows: DataFrame,
    seed: int,
    fraction: float = SAMPLE_FRACTION,
    limit: int | None = SAMPLE_ROWS,
) -> DataFrame:
    """Draw a random sample in one scan. The result depends on input partitioning, so it is checkpointed before use."""
    if limit is None:
        return checkpoint(rows.sample(fraction, seed))
    draw = col("_draw")
    candidates = rows.withColumn("_draw", rand(seed)).where(
        draw < _prefilter_rate(rows.count(), fraction, limit)
    )
    sampled = checkpoint_and_measure(candidates.hint("rebalance", "_draw"))
    if sampled.count > limit:
        cutoff = (
            sampled.rows.select(draw)
            .orderBy(draw)
            .limit(limit + 1)
            .agg(F.max(draw))
            .first()[0]
        )
        sampled = sampled.where(draw < cutoff)
    return sampled.rows.drop("_draw")


def repeatable_sample(
    rows: DataFrame,
    seed: int,
    fraction: float = SAMPLE_FRACTION,
    limit: int = SAMPLE_ROWS,
) -> DataFrame:
    """Draw a deterministic sample that depends only on the seed and the data, not on row order or partitioning.

    A row's draw is a hash of its content. On its own, that would keep all duplicates of a row or none, so n duplicates
    get the draws (u + 0) / n ... (u + n - 1) / n from their shared hash u, and a second scan fetches the selected rows.

    Counting all duplicates would shuffle one hash per distinct row. They are therefore counted only for rows flagged by
    a frequent-items sketch and for an initial hash-based oversample, whose draws are scaled down to compensate. If the
    draws show that the oversample is skewed because mid-sized duplicate groups dominate the table, all are counted.
    """
    row_count = rows.count()
    rate = _prefilter_rate(row_count, fraction, limit)
    hash_cols = {
        "_left": _row_hash(rows, seed, "left"),
        "_right": _row_hash(rows, seed, "right"),
    }
    hashed = rows.withColumns(hash_cols)
    maybe_frequent = col("_left").isin(
        hashed.freqItems(["_left"], FREQUENT_SHARE).first()[0]
    )
    frequency = col("count")
    uniform_hash = shiftrightunsigned("_left", 11) / 2.0**53

    for oversample_rate in (min(FIRST_SAMPLE_FACTOR * rate, 1.0), 1.0):
        hash_counts = (
            hashed.where((uniform_hash < oversample_rate) | maybe_frequent)
            .groupBy(*hash_cols)
            .count()
        )
        # The sketch's false positives depend on partitioning, so use the exact count to decide which rows are frequent.
        scale = when(frequency > FREQUENT_SHARE * row_count, 1.0).otherwise(
            oversample_rate
        )
        draw_count = ceil((frequency * rate - uniform_hash) / scale)
        eligible = hash_counts.where(
            (uniform_hash < scale) & (draw_count > 0)
        ).withColumn("draws", draw_count)
        candidates, metrics = checkpoint_with(
            eligible,
            draws=F.sum("draws"),
            squares=F.sum(F.pow("draws", 2) * (1 - scale)),
        )
        expected = row_count * rate
        if (
            abs((metrics["draws"] or 0) - expected) <= 3 * math.sqrt(expected)
            and (metrics["squares"] or 0) <= 2 * expected
        ):
            break
    exploded = candidates.rows.withColumn(
        "copy", explode(sequence(lit(0), col("draws") - 1))
    )
    sampled = exploded.orderBy(
        (uniform_hash + col("copy") * scale) / frequency, *hash_cols
    ).limit(limit)
    sample_counts = checkpoint_and_measure(
        sampled.groupBy(*hash_cols).agg(count("*").alias("_times"))
    )

    row_struct = struct(*(values.column(name) for name in rows.columns))
    selected = (
        join_lookup(hashed, sample_counts, list(hash_cols))
        .groupBy(*hash_cols, "_times")
        .agg(first(row_struct).alias("row"))
    )
    return selected.select(inline(array_repeat("row", col("_times").cast("int"))))


def sampled_profiles(
    tables: Sequence[Table],
    seed: int,
    limit: int | None = SAMPLE_ROWS,
    top: bool = True,
) -> DataFrame:
    """Profile a sample of each table. ``row_count`` is the full table size and ``sample_rows`` is the sample size."""
    samples = [
        table.with_rows(random_sample(table.rows, seed, limit=limit))
        for table in tables
    ]
    profiles = profile.column_profiles(samples, top=top).withColumnRenamed(
        "row_count", "sample_rows"
    )
    return profiles.join(profile.row_counts(tables), TABLE_KEY)


def _prefilter_rate(row_count: int, fraction: float, limit: int) -> float:
    """Cap the sampling rate to yield ``limit`` rows plus ten standard deviations, which keeps the sort small."""
    if not 0 < fraction <= 1 or limit < 1:
        raise ValueError(
            f"a sample needs a fraction in (0, 1] and a positive limit, not {fraction} and {limit}"
        )
    return min(fraction, (limit + 10 * math.sqrt(limit) + 10) / max(row_count, 1))


def _row_hash(rows: DataFrame, seed: int, salt: str) -> Column:
    hash_inputs = [
        expr
        for field in rows.schema
        for expr in (values.to_hashable(field), values.column(field.name).isNull())
    ]
    return xxhash64(lit(seed), lit(salt), *hash_inputs)
