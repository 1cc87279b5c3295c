"""Univariate and multivariate detection of the individual rows behind an outlier anomaly."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    covar_samp,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tablewatch import limits
from tablewatch.frames import Measured, join_lookup, checkpoint_and_measure
from tablewatch.functions import rules
from tablewatch.functions.values import as_number, column, nan_as_null
from tablewatch.operators import distribution

MIN_GROUP_VALUES = 20
MIN_LEARNING_ROWS = 30
MIN_DETERMINANT = 1e-12

OUTLIERS_SCHEMA = "array<struct<column_name string, outlier_value double, side string, fence double, zscore double>>"


def with_outliers(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add ``faults``, listing each given column whose value is outside the table's IQR fences, with its z-score."""
    summary = distribution.summarize(
        distribution.unpivot_numeric_columns(df, column_names), ["column_name"]
    )
    # The summary has only one row per column, so inline its fences as literals to avoid a join.
    column_stats = summary.select(
        "column_name", "mean", "std", *rules.row_fences("p25", "p75")
    ).collect()
    outliers = []
    for name, mean, std, lower, upper in sorted(
        column_stats, key=lambda row: column_names.index(row.column_name)
    ):
        value = as_number(df.schema[name])
        is_below = value < nan_as_null(lit(lower))
        outlier = struct(
            lit(name),
            value,
            when(is_below, "below").otherwise("above"),
            when(is_below, lower).otherwise(upper),
            try_divide(value - mean, lit(std)),
        )
        outliers.append(
            when(is_below | (value > upper), array(outlier))
            .otherwise(array())
            .cast(OUTLIERS_SCHEMA)
        )
    return df.withColumn("faults", concat(array().cast(OUTLIERS_SCHEMA), *outliers))


def group_fences(
    df: DataFrame, group_col: str, value_col: str, min_values: int = MIN_GROUP_VALUES
) -> DataFrame:
    """Compute a column's IQR fences: one row per group with enough values, plus a table-wide row with a null group."""
    key = column(group_col)
    group_keys = when(key.isNull(), array(key)).otherwise(array(key, lit(None)))
    group_values = df.select(
        explode(group_keys).alias("group"),
        as_number(df.schema[value_col]).alias("value"),
    )
    summary = distribution.summarize(group_values, ["group"])
    eligible = summary.where(col("group").isNull() | (col("value_count") >= min_values))
    return eligible.select(
        col("group").alias(group_col), *rules.row_fences("p25", "p75")
    )


def find_outlier_rows(
    df: DataFrame, fences: Measured, group_col: str, value_col: str
) -> DataFrame:
    """Return batch or streaming rows strictly outside their group's fences, falling back to the table-wide fences.

    ``own_fences`` is true when the group's fences were used.
    """
    table_fences = fences.rows.where(column(group_col).isNull()).first()
    joined = join_lookup(
        df, fences.where(column(group_col).isNotNull()), [group_col], "left"
    )
    with_fences = joined.withColumn("own_fences", col("lower_fence").isNotNull())
    if table_fences is not None:
        fence_cols = ("lower_fence", "upper_fence")
        with_fences = with_fences.withColumns(
            {name: coalesce(name, lit(table_fences[name])) for name in fence_cols}
        )
    value = as_number(df.schema[value_col])
    return with_fences.where(
        (value < nan_as_null("lower_fence")) | (value > col("upper_fence"))
    )


def fit_covariance_model(
    df: DataFrame, group_col: str, features: Sequence[Column]
) -> DataFrame:
    """Compute each group's feature ``means`` and the row-major Cholesky ``factor`` of its sample covariance matrix.

    Groups with too few rows or nearly collinear features are excluded.
    """
    pairs = [(i, j) for j, i in combinations_with_replacement(range(len(features)), 2)]
    model = df.groupBy(group_col).agg(
        count("*").alias("rows"),
        array(*(avg(feature) for feature in features)).alias("means"),
        *(
            covar_samp(features[i], features[j]).alias(f"cell_{i}_{j}")
            for i, j in pairs
        ),
    )
    # Decompose in place, column by column: each covariance is replaced by its factor entry, which later entries use.
    matrix = {(i, j): col(f"cell_{i}_{j}") for i, j in pairs}
    determinant = lit(1.0)
    for i, j in pairs:
        residual = matrix[i, j] - sum(matrix[i, k] * matrix[j, k] for k in range(j))
        if i == j:
            determinant *= matrix[i, i] * matrix[i, i]
        entry = (
            sqrt(when(residual > 0, residual))
            if i == j
            else try_divide(residual, matrix[j, j])
        )
        model = model.withColumn(f"cell_{i}_{j}", entry)
    factor = array(
        *(array(*(matrix[i, j] for j in range(i + 1))) for i in range(len(features)))
    )
    is_valid = (col("rows") >= MIN_LEARNING_ROWS) & (
        nan_as_null(determinant) >= MIN_DETERMINANT
    )
    return model.where(is_valid).select(group_col, "means", factor.alias("factor"))


def with_mahalanobis_distance(
    df: DataFrame, model: DataFrame, group_col: str, features: Sequence[Column]
) -> DataFrame:
    """Add each row's Mahalanobis ``distance`` from its group mean (null without a model) and ``is_outlier``."""
    scored = join_lookup(df, checkpoint_and_measure(model), [group_col], "left")
    factor = col("factor")
    whitened_cols = [f"_whitened_{i}" for i in range(len(features))]
    for i, feature in enumerate(features):
        explained = sum(factor[i][j] * col(whitened_cols[j]) for j in range(i))
        scored = scored.withColumn(
            whitened_cols[i], (feature - col("means")[i] - explained) / factor[i][i]
        )
    scored = scored.withColumn(
        "distance", sqrt(sum(col(name) * col(name) for name in whitened_cols))
    )
    is_outlier = coalesce(col("distance") > limits.ZSCORE_LIMIT, lit(False))
    return scored.withColumn("is_outlier", is_outlier).drop(
        "means", "factor", *whitened_cols
    )
