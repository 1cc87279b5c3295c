"""Detection rules shared by batch, streaming and stored-profile checks."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, try_divide, when

from tablewatch import limits
from tablewatch.functions.values import nan_as_null, round_statistic

ZSCORE_STATISTICS = ("mean", "std", "min_val", "max_val")
NUMERIC_STATISTICS = (*ZSCORE_STATISTICS, "p25", "p75")
FENCE_PLACES = 6

Limit = Column | float


def null_severity(
    rate: Column | str,
    warning: Limit = limits.NULL_WARNING,
    critical: Limit = limits.NULL_CRITICAL,
) -> Column:
    """Return critical or medium if the null rate reaches that threshold, else null. Critical takes precedence."""
    rate = nan_as_null(rate)
    return when(rate >= critical, "critical").when(rate >= warning, "medium")


def fences(
    p25: Column, p75: Column, factor: Limit = limits.IQR_FACTOR
) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, ``factor`` interquartile ranges (IQRs) outside the quartiles."""
    margin = (p75 - p25) * factor
    return p25 - margin, p75 + margin


def row_fences(p25: Column | str, p75: Column | str) -> tuple[Column, Column]:
    """Return fences for row-level checks, rounded so floating-point error cannot flag boundary values as outliers."""
    lower, upper = fences(round_statistic(p25), round_statistic(p75))
    return round_statistic(lower, FENCE_PLACES).alias("lower_fence"), round_statistic(
        upper, FENCE_PLACES
    ).alias("upper_fence")


def crosses_fence(
    stats: Column, factor: Limit = limits.IQR_FACTOR, fresh: bool = False
) -> Column:
    """Return whether a non-constant column with all six statistics has a min or max strictly outside the fences.

    Set ``fresh`` for statistics computed directly from the data. Their mean is missing only if the column contains
    both positive and negative infinity, so it is not required.
    """
    is_eligible = stats["std"] != 0
    for name in NUMERIC_STATISTICS:
        if not (fresh and name == "mean"):
            is_eligible &= nan_as_null(stats[name]).isNotNull()
    lower, upper = fences(stats["p25"], stats["p75"], factor)
    return is_eligible & ((stats["min_val"] < lower) | (stats["max_val"] > upper))


def extreme_value(stats: Column) -> Column:
    """Return the column's minimum or maximum, whichever is further from the mean. Ties return the maximum."""
    max_val, min_val, mean = (
        nan_as_null(stats[name]) for name in ("max_val", "min_val", "mean")
    )
    return when(max_val - mean >= mean - min_val, max_val).when(
        max_val - mean < mean - min_val, min_val
    )


def extreme_zscore(stats: Column) -> Column:
    """Return the column's largest absolute z-score, or null unless the standard deviation is positive."""
    max_val, min_val, mean, std = (
        nan_as_null(stats[name]) for name in ("max_val", "min_val", "mean", "std")
    )
    has_valid_stats = (std > 0) & max_val.isNotNull() & min_val.isNotNull()
    return when(
        has_valid_stats,
        nan_as_null(try_divide(greatest(max_val - mean, mean - min_val), std)),
    )


def deviates(stats: Column) -> Column:
    """Return whether the column's min or max is strictly more than three standard deviations from the mean."""
    return coalesce(extreme_zscore(stats) > limits.ZSCORE_LIMIT, lit(False))


def volume_ratio(row_count: Column, history_days: Column, mean_rows: Column) -> Column:
    """Return the ratio of the row count to its daily mean, or null if there is insufficient history."""
    return when(
        history_days >= limits.MIN_HISTORY_DAYS, try_divide(row_count, mean_rows)
    )


def volume_verdict(
    ratio: Column,
    drop_fraction: Limit = limits.DROP_FRACTION,
    spike_ratio: Limit = limits.SPIKE_RATIO,
) -> Column:
    """Classify a volume ratio as skipped, drop, spike or steady. A ratio equal to a threshold is steady."""
    return (
        when(ratio.isNull(), "skipped")
        .when(ratio < 1 - drop_fraction, "drop")
        .when(ratio > spike_ratio, "spike")
        .otherwise("steady")
    )


def volume_severity(verdict: Column) -> Column:
    """Return critical for a drop, high for a spike, and null otherwise."""
    return when(verdict == "drop", "critical").when(verdict == "spike", "high")


def change_severity(change_kind: Column) -> Column:
    """Return critical for removed columns, which break consumers, and medium for added ones, which only need review."""
    return when(change_kind == "removed", "critical").otherwise("medium")


def gate_verdict(critical_total: Column) -> Column:
    """Return the quality gate result: failed if there are any critical anomalies, otherwise passed."""
    return when(critical_total > 0, "failed").otherwise("passed")
