"""Sigma clipping: apply the three-sigma rule iteratively until extreme outliers no longer mask smaller ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by

from tablewatch.frames import checkpoint, checkpoint_with, join_lookup, union_all
from tablewatch.functions.values import nan_as_null
from tablewatch.limits import ZSCORE_LIMIT
from tablewatch.operators import distribution

MAX_CLIPS = 20


def clip(
    df: DataFrame,
    keys: Sequence[str],
    max_clips: int = MAX_CLIPS,
    limit: float = ZSCORE_LIMIT,
) -> DataFrame:
    """Return each group's sigma-clipped moments of ``value``. ``clips`` counts the iterations that removed values.

    The input is scanned once and reduced to counts per distinct value. These stay distributed and need one aggregation
    per iteration: a group's retained values always form a range, so a pass needs only the previous range and moments.
    """
    value = col("value")
    value_counts = (
        df.where(value.isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("frequency"))
    )
    frequencies = inliers = checkpoint(value_counts)

    def is_outlier(point: Column) -> Column:
        return coalesce(
            nan_as_null(F.abs(point - col("mean"))) > limit * col("std"), lit(False)
        )

    needs_clipping = (is_outlier(col("min_val")) | is_outlier(col("max_val"))) & (
        col("clips") < max_clips
    )
    is_inlier = value.between(col("min_val"), col("max_val")) & ~is_outlier(value)
    pass_results = []
    for iteration in range(max_clips + 1):
        moments = distribution.weighted_moments(inliers, keys).withColumn(
            "clips", lit(iteration)
        )
        state, metrics = checkpoint_with(moments, unsettled=count_if(needs_clipping))
        pass_results.append(state.rows)
        if not metrics["unsettled"]:
            break
        inliers = join_lookup(frequencies, state.where(needs_clipping), keys).where(
            is_inlier
        )

    return (
        union_all(pass_results)
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            F.max("clips").alias("clips"),
            F.min("value_count").alias("kept_count"),
            *(
                max_by(name, "clips").alias(name)
                for name in ("mean", "std", "min_val", "max_val")
            ),
        )
    )
