"""Drift checks that a column profile cannot cover: week over week, per segment and inside JSON columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    explode_outer,
    lag,
    lead,
    least,
    lit,
    when,
)

from tablewatch import limits
from tablewatch.frames import (
    Measured,
    checkpoint,
    join_lookup,
    checkpoint_and_measure,
    melt,
    union_all,
)
from tablewatch.functions import rules, strict_json, values
from tablewatch.functions.clock import day_of, week_start
from tablewatch.operators import distribution, ordered, profile
from tablewatch.sources.warehouse import Table

_WEEK_KEY = ["column_name", "week_start"]
_SIDES = ("current", "baseline")


def distribution_drift(
    df: DataFrame, date_column: str, column_names: Sequence[str]
) -> DataFrame:
    """Compute the exact week-over-week Kolmogorov-Smirnov distance and both weeks' medians per numeric column.

    Both metrics use cumulative counts over the distinct values, computed in range partitions.
    """
    unpivoted = distribution.unpivot_numeric_columns(
        df, column_names, [week_start(day_of(df, date_column)).alias("week_start")]
    )
    frequencies = unpivoted.groupBy(*_WEEK_KEY, "value").agg(
        count("*").alias("frequency")
    )
    value = col("value")
    counts = {f"{side}_through": col(side) for side in _SIDES}
    paired = checkpoint(_join_previous_week(frequencies))
    cumulative = join_lookup(
        ordered.with_running_aggregate(paired, _WEEK_KEY, [value], F.sum, counts),
        _weekly_totals(paired),
        _WEEK_KEY,
    )

    def median(side: str) -> Column:
        doubled = col(f"{side}_through") * 2
        total = col(f"{side}_total")
        lower = F.min(when(doubled >= total, value))
        upper = F.min(when(doubled > total, value))
        return distribution.interpolate(lower, upper, 0.5)

    current_cdf, baseline_cdf = (
        col(f"{side}_through") / col(f"{side}_total") for side in _SIDES
    )
    return cumulative.groupBy(*_WEEK_KEY).agg(
        F.max("current_total").alias("value_count"),
        F.max("baseline_total").alias("baseline_count"),
        median("current").alias("median_value"),
        median("baseline").alias("baseline_median"),
        F.max(F.abs(current_cdf - baseline_cdf)).alias("ks_distance"),
    )


def category_drift(
    df: DataFrame, date_column: str, column_names: Sequence[str]
) -> DataFrame:
    """Compute week-over-week counts of new and vanished values, and the total variation distance, per column."""
    week = week_start(day_of(df, date_column)).alias("week_start")

    def count_frequencies(key_type: str) -> DataFrame:
        fields = [
            field
            for field in df.schema
            if field.name in column_names
            and values.key_type(field.dataType) == key_type
        ]
        unpivoted = melt(
            df, {field.name: values.typed_key(field) for field in fields}, [week]
        )
        return _join_previous_week(
            unpivoted.groupBy(*_WEEK_KEY, "value").agg(count("*").alias("frequency"))
        )

    # Group by (current, baseline) frequency: values with the same pair contribute equally, and there are far fewer
    # distinct pairs than values.
    key_types = sorted(
        {values.key_type(df.schema[name].dataType) for name in column_names}
    )
    frequency_pairs = checkpoint(
        union_all(count_frequencies(key_type).drop("value") for key_type in key_types)
        .groupBy(*_WEEK_KEY, *_SIDES)
        .count()
    )

    current = col("current")
    baseline = col("baseline")
    num_values = col("count")
    tv_distance = (
        F.sum(
            num_values
            * F.abs(current / col("current_total") - baseline / col("baseline_total"))
        )
        / 2
    )
    return (
        join_lookup(
            frequency_pairs, _weekly_totals(frequency_pairs, num_values), _WEEK_KEY
        )
        .groupBy(*_WEEK_KEY)
        .agg(
            F.sum(when(current > 0, num_values).otherwise(0)).alias("cardinality"),
            F.sum(when(baseline == 0, num_values).otherwise(0)).alias("new_values"),
            F.sum(when(current == 0, num_values).otherwise(0)).alias("vanished_values"),
            least(tv_distance, lit(1.0)).alias("share_shift"),
        )
    )


def segment_null_anomalies(table: Table, date_column: str, segment: str) -> DataFrame:
    """Apply the null-rate rule per day and segment, adding the day's overall rate and whether it masks the anomaly."""
    dated = table.rows.where(values.column(date_column).isNotNull())
    by = {"dt": day_of(dated, date_column), "segment": values.column(segment)}
    stats = profile.null_profiles([table.with_rows(dated)], by).where(
        ~col("column_name").isin(date_column, segment)
    )
    stats = checkpoint(
        stats.select(*by, "column_name", "row_count", "null_count", "null_rate")
    )
    daily = stats.groupBy("dt", "column_name").agg(
        (F.sum("null_count") / F.sum("row_count")).alias("day_null_rate")
    )
    flagged = (
        stats.withColumn("severity", rules.null_severity("null_rate"))
        .dropna(subset="severity")
        .drop("null_count")
    )
    joined = join_lookup(
        flagged, checkpoint_and_measure(daily), ["dt", "column_name"]
    ).withColumnRenamed("segment", segment)
    return joined.withColumn("is_hidden", col("day_null_rate") < limits.NULL_WARNING)


def json_member_changes(
    df: DataFrame, date_column: str, column_names: Sequence[str]
) -> DataFrame:
    """Detect schema changes in JSON columns: members added or removed since the last day with a parseable object."""
    dated = df.where(values.column(date_column).isNotNull())
    parsed = {
        name: strict_json.member_names(values.column(name)) for name in column_names
    }
    objects = melt(dated, parsed, [day_of(df, date_column).alias("dt")]).where(
        col("value").isNotNull()
    )
    # An empty object has no members but still defines a schema for its day, so explode_outer keeps it as a null name.
    exploded = objects.select(
        "column_name", "dt", explode_outer("value").alias("member_name")
    )
    members = checkpoint(
        exploded.groupBy(*exploded.columns).agg(count("*").alias("row_count"))
    )

    date_window = Window.partitionBy("column_name").orderBy("dt")
    adjacent_days = {
        "earlier": lag("dt").over(date_window),
        "later": lead("dt").over(date_window),
    }
    days = checkpoint_and_measure(
        members.select("column_name", "dt").distinct().withColumns(adjacent_days)
    )
    joined = join_lookup(
        members.dropna(subset="member_name"), days, ["column_name", "dt"]
    )

    def build_candidates(
        kind: str, day_column: str, baseline_day_column: str
    ) -> DataFrame:
        dates = [
            col(day_column).alias("dt"),
            col(baseline_day_column).alias("baseline_dt"),
        ]
        return joined.select(
            "column_name",
            *dates,
            "member_name",
            lit(kind).alias("change_kind"),
            "row_count",
        ).dropna()

    # A member present on both days yields both an "added" and a "removed" candidate, so keep only unpaired candidates.
    candidates = union_all(
        [
            build_candidates("added", "dt", "earlier"),
            build_candidates("removed", "later", "dt"),
        ]
    )
    return (
        candidates.groupBy("column_name", "dt", "baseline_dt", "member_name")
        .agg(
            count("*").alias("claims"),
            F.max("change_kind").alias("change_kind"),
            F.max("row_count").alias("row_count"),
        )
        .where(col("claims") == 1)
        .withColumn("severity", rules.change_severity(col("change_kind")))
        .drop("claims")
    )


def _join_previous_week(frequencies: DataFrame) -> DataFrame:
    """Return the ``current`` and previous-week ``baseline`` frequency per column, week and value."""
    offset_days = col("age")
    exploded = frequencies.dropna().withColumn("age", explode(lit([0, 7])))
    return exploded.groupBy(
        "column_name", date_add("week_start", offset_days).alias("week_start"), "value"
    ).agg(
        F.sum(when(offset_days == 0, col("frequency")).otherwise(0)).alias("current"),
        F.sum(when(offset_days == 7, col("frequency")).otherwise(0)).alias("baseline"),
    )


def _weekly_totals(paired: DataFrame, weight: Column | int = 1) -> Measured:
    """Compute ``current_total`` and ``baseline_total`` for each column and week where both are positive."""
    totals = paired.groupBy(*_WEEK_KEY).agg(
        *(F.sum(col(side) * weight).alias(f"{side}_total") for side in _SIDES)
    )
    return checkpoint_and_measure(
        totals.where((col("current_total") > 0) & (col("baseline_total") > 0))
    )
