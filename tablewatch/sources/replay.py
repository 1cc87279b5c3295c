"""Split a stored table into batches to backfill or test an incremental job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import last_day, percentile_approx

from tablewatch.functions.clock import utc_month, within_days

BATCHES = 3


def ordered_batches(
    df: DataFrame,
    sort_key: Column,
    num_batches: int = BATCHES,
    boundary: Column | None = None,
) -> list[DataFrame]:
    """Split into up to ``num_batches`` similarly sized batches by ascending ``sort_key``, keeping ties together.

    ``boundary`` maps a sort key to the nearest valid batch start, such as the preceding midnight.
    """
    quantiles = [index / num_batches for index in range(1, num_batches)]
    split_points_expr = percentile_approx(
        sort_key if boundary is None else boundary, quantiles, 100
    )
    # Arrow returns timezone-aware timestamps. Naive local times are ambiguous for an hour when DST ends.
    split_points = (
        df.agg(split_points_expr).toArrow()[0][0].as_py() if quantiles else None
    )
    batches, remaining_df = [], df
    for split_point in sorted(set(split_points or ())):
        batches.append(remaining_df.where(sort_key.isNull() | (sort_key < split_point)))
        remaining_df = df.where(sort_key >= split_point)
    return [*batches, remaining_df]


def monthly_batches(df: DataFrame, time_column: str) -> dict[str, DataFrame]:
    """Return one batch per UTC month of a non-null timestamp column, oldest first, keyed by month start date."""
    month = utc_month(time_column)
    month_ranges = sorted(df.select(month, last_day(month)).distinct().collect())
    return {
        start.isoformat(): df.where(within_days(df, time_column, start, end))
        for start, end in month_ranges
    }
