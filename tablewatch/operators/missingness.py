"""Learn baseline missing-value rates, so that fixed thresholds do not have to fit every column."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    try_divide,
)

from tablewatch.frames import Measured, join_lookup, checkpoint_and_measure
from tablewatch.functions import findings
from tablewatch.functions.clock import as_utc
from tablewatch.functions.values import present
from tablewatch.limits import NULL_WARNING, ZSCORE_LIMIT
from tablewatch.sources.warehouse import TABLE_KEY

MIN_LEARNING_RATES = 5
MIN_HEADROOM = 0.005
MAX_HEADROOM = 0.02
# Prior weights: a group needs about this many rows before its own missing rate outweighs that of its parent group.
BROAD_PRIOR_ROWS = 10
NARROW_PRIOR_ROWS = 200

SERIES_KEY = [*TABLE_KEY, "column_name"]


def null_rate_series(profiles: DataFrame) -> DataFrame:
    """Return every stored null rate in [0, 1] with its table, column and profile timestamp."""
    rates = profiles.select(
        *TABLE_KEY, "profiled_at", inline(findings.select_stats_fields("null_rate"))
    )
    return rates.where(col("null_rate").between(0, 1))


def learn_null_limits(profiles: DataFrame, before: datetime) -> DataFrame:
    """Compute each column's ``learned_limit``: three standard deviations above its mean null rate before a cutoff.

    By Cantelli's inequality, at most 10% of any series exceeds that value. The limit adds a small margin for constant
    series and is capped close to the highest observed rate. Decimal sums make it independent of row order.
    """
    rate = col("null_rate").cast("decimal(9,8)")
    train_rates = null_rate_series(profiles.where(col("profiled_at") < as_utc(before)))
    count = F.count("*")
    mean = F.sum(rate).cast("double") / count
    mean_square = F.sum(rate * rate).cast("double") / count
    std = sqrt(greatest(mean_square - mean * mean, lit(0.0)))
    limit = least(
        mean + ZSCORE_LIMIT * std + MIN_HEADROOM,
        F.max("null_rate") + MAX_HEADROOM,
        lit(1.0),
    )
    learned_limits = train_rates.groupBy(*SERIES_KEY).agg(
        count.alias("train_count"), limit.alias("learned_limit")
    )
    return learned_limits.where(col("train_count") >= MIN_LEARNING_RATES)


def evaluate_null_limits(
    profiles: DataFrame, learned_limits: DataFrame, since: datetime
) -> DataFrame:
    """For each learned limit, count the null rates from ``since`` on that exceed it and that reach the fixed limit."""
    test_rates = null_rate_series(profiles.where(col("profiled_at") >= as_utc(since)))
    rate = col("null_rate")
    counts = {
        "test_count": F.count("*"),
        "learned_alerts": count_if(rate > col("learned_limit")),
        "fixed_alerts": count_if(rate >= NULL_WARNING),
    }
    joined = join_lookup(test_rates, checkpoint_and_measure(learned_limits), SERIES_KEY)
    alert_counts = joined.groupBy(*SERIES_KEY).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return learned_limits.join(alert_counts, SERIES_KEY, "left").fillna(0, list(counts))


@dataclass(frozen=True)
class MissingValueModel:
    """Model of the probability that ``target`` is missing, given categorical features.

    Uses hierarchical smoothing: the estimate starts at the overall missing rate, moves towards the rate of rows
    matching on the first feature, then towards the rate of rows matching on all features. Each step is weighted by
    the group's row count. Unseen values fall back to the coarser estimate. Fitting takes a single aggregation.
    """

    target: str
    features: Sequence[str]
    overall: float
    kinds: Measured

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, features: Sequence[str]
    ) -> "MissingValueModel":
        """Fit the model to ``df``. List the most predictive feature first."""
        missing_count = count_if(present(df.schema[target]).isNull())
        group_counts = checkpoint_and_measure(
            df.groupBy(*features).agg(
                F.count("*").alias("_seen"), missing_count.alias("_missing")
            )
        )
        overall_rate = group_counts.rows.agg(
            try_divide(F.sum("_missing"), F.sum("_seen"))
        ).first()[0]
        return cls(
            target,
            features,
            0.5 if overall_rate is None else overall_rate,
            group_counts,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``is_missing`` and the predicted ``probability`` that the target is missing."""
        sums = [F.sum(name).alias(name) for name in ("_seen", "_missing")]
        coarse_counts = checkpoint_and_measure(
            self.kinds.rows.groupBy(self.features[0]).agg(*sums)
        )
        scored = df.withColumns(
            {
                "is_missing": present(df.schema[self.target]).isNull(),
                "probability": lit(self.overall),
            }
        )
        levels = [
            (coarse_counts, self.features[:1], BROAD_PRIOR_ROWS),
            (self.kinds, self.features, NARROW_PRIOR_ROWS),
        ]
        for counts, keys, prior_weight in levels:
            smoothed = (col("_missing") + prior_weight * col("probability")) / (
                col("_seen") + prior_weight
            )
            joined = join_lookup(scored, counts, keys, "left")
            scored = joined.withColumn(
                "probability", coalesce(smoothed, "probability")
            ).drop("_seen", "_missing")
        return scored
