"""Follow-up jobs for findings: quarantine outlier rows and distinguish anomalous nulls from expected ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, size

from tablewatch.functions.clock import as_utc, utc_day
from tablewatch.functions.values import column
from tablewatch.operators import missingness, outliers
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import save, save_all


def quarantine_outliers(
    df: DataFrame, column_names: Sequence[str], output: Folder
) -> tuple[DataFrame, DataFrame]:
    """Write each row once, to either the quarantine table (with its ``faults``) or the clean table, and return both."""
    flagged = outliers.with_outliers(df, column_names)
    has_outliers = size("faults") > 0
    return save_all(
        output,
        outlier_rows=flagged.where(has_outliers),
        clean_rows=flagged.where(~has_outliers).drop("faults"),
    )


def learn_null_limits(
    profiles: DataFrame, cutoff: datetime, output: Folder
) -> DataFrame:
    """Fit and save per-column null rate thresholds on profiles before ``cutoff``, then evaluate them on the rest."""
    thresholds = save(
        missingness.learn_null_limits(profiles, cutoff), output / "null_limits"
    )
    return missingness.evaluate_null_limits(profiles, thresholds, cutoff)


def predict_missing_values(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    load_column: str,
    cutoff: datetime,
    output: Folder,
) -> DataFrame:
    """Train on rows loaded before ``cutoff``, score rows loaded from then on, and save null rates per load date.

    If the actual and expected rates rise together, the feature distribution has shifted. If only the actual rate
    rises, there is a data quality issue.
    """
    loaded_at = column(load_column)
    model = missingness.MissingValueModel.fit(
        df.where(loaded_at < as_utc(cutoff)), target, features
    )
    scored = model.score(df.where(loaded_at >= as_utc(cutoff)))
    daily_null_rates = scored.groupBy(utc_day(loaded_at).alias("load_dt")).agg(
        count("*").alias("row_count"),
        avg("probability").alias("expected_null_rate"),
        avg(col("is_missing").cast("int")).alias("actual_null_rate"),
    )
    save(daily_null_rates, output / "daily_null_rates")
    return scored
