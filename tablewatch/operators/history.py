"""Change detection between consecutive saved profiles of a table.

A table's profiles are ordered by ``profiled_at``, then ``profile_id``, so late-arriving profiles are sorted by event
time. A profile's baseline is the one immediately before it.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    bitwise_not,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    map_from_arrays,
    map_zip_with,
    struct,
    transform,
    unix_micros,
    when,
)

from tablewatch import limits
from tablewatch.frames import checkpoint, unnest
from tablewatch.functions import findings, rules
from tablewatch.functions.values import nan_as_null
from tablewatch.operators import ordered
from tablewatch.sources.warehouse import TABLE_KEY

PROFILE_ORDER = ["profiled_at", "profile_id"]
PROFILE_KEY = ["profile_id", *TABLE_KEY]


def column_names() -> Column:
    """Return a profile's column names in order, aliased as ``names``."""
    return col("schema_fields.column_name").alias("names")


def with_baseline(profiles: DataFrame, *columns: str) -> DataFrame:
    """Add ``baseline``: the previous profile's id, timestamp and ``columns``, or null for a table's first profile."""
    return ordered.with_lag(
        profiles, TABLE_KEY, PROFILE_ORDER, "baseline", struct(*PROFILE_ORDER, *columns)
    )


def with_replaced_at(profiles: DataFrame) -> DataFrame:
    """Add ``replaced_at``: the timestamp of the table's next profile, or null for its latest profile."""
    return ordered.with_lag(
        profiles, TABLE_KEY, _newest_first(), "replaced_at", col("profiled_at")
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each table."""
    return ordered.first_rows(profiles, TABLE_KEY, _newest_first()).drop("place")


def schema_changes(profiles: DataFrame) -> DataFrame:
    """Return a row per column added or removed since the baseline, with ``seq``, ``change_kind`` and ``severity``."""
    return _classify_schema_changes(
        with_baseline(
            profiles.select(*TABLE_KEY, *PROFILE_ORDER, column_names()), "names"
        )
    )


def schema_changes_on_arrival(profiles: DataFrame) -> DataFrame:
    """Compute ``schema_changes`` in arrival (id) order, comparing each profile with the latest one already received.

    A profile older than that baseline is stale and is skipped, so no change ever has to be retracted.
    """
    schemas = profiles.select(*TABLE_KEY, *PROFILE_ORDER, column_names())
    agg_inputs = {"baseline": struct(*PROFILE_ORDER, "names")}
    paired = ordered.with_running_aggregate(
        schemas, TABLE_KEY, ["profile_id"], F.max, agg_inputs, inclusive=False
    )
    return _classify_schema_changes(
        paired.where(col("baseline.profiled_at") <= col("profiled_at"))
    )


def profile_drift(
    profiles: DataFrame, shift_limit: float = limits.ZSCORE_LIMIT
) -> DataFrame:
    """Return columns with new top values or a mean shift of more than ``shift_limit`` baseline standard deviations."""
    stats = findings.select_stats_fields(
        "null_rate", "mean", "std", "top_values"
    ).alias("stats")
    paired = with_baseline(profiles.select(*TABLE_KEY, *PROFILE_ORDER, stats), "stats")

    def compute_drift(_: Column, current: Column, baseline: Column) -> Column:
        baseline_std = nan_as_null(baseline["std"])
        mean_shift = when(
            baseline_std > 0,
            nan_as_null((current["mean"] - baseline["mean"]) / baseline_std),
        )
        new_count = array_size(
            array_except(array_compact(current["top_values"]), baseline["top_values"])
        )
        return struct(
            mean_shift.alias("mean_shift"),
            coalesce(
                when(array_size(baseline["top_values"]) > 0, new_count), lit(0)
            ).alias("new_top_values"),
            nan_as_null(current["null_rate"]).alias("null_rate"),
            nan_as_null(baseline["null_rate"]).alias("baseline_null_rate"),
        )

    stats_by_name = [
        map_from_arrays(f"{side}.column_name", side)
        for side in ("stats", "baseline.stats")
    ]
    keys = ["profile_id", col("baseline.profile_id").alias("baseline_id"), *TABLE_KEY]
    drift = paired.select(
        *keys,
        explode(map_zip_with(*stats_by_name, compute_drift)).alias(
            "column_name", "drift"
        ),
    )
    has_drifted = (F.abs("mean_shift") > shift_limit) | (col("new_top_values") > 0)
    return drift.select("*", "drift.*").drop("drift").where(has_drifted)


def profile_changes(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and column, with its metrics and the metric and schema changes since the baseline.

    ``is_added``, ``removed_columns``, ``row_growth`` and ``cardinality_change`` are null if there is no baseline,
    or if the baseline lacks that metric.
    """
    stats = findings.select_stats_fields("null_rate", "cardinality").alias("stats")
    projected = profiles.select(
        *TABLE_KEY, *PROFILE_ORDER, "row_count", column_names(), stats
    )
    baseline = col("baseline")

    def add_change_fields(entry: Column) -> Column:
        matches = F.filter(
            baseline["stats"],
            lambda previous: previous["column_name"] == entry["column_name"],
        )
        flagged = entry.withField(
            "is_added", ~array_contains(baseline["names"], entry["column_name"])
        )
        return flagged.withField(
            "cardinality_change", entry["cardinality"] - get(matches, 0)["cardinality"]
        )

    return with_baseline(projected, "row_count", "names", "stats").select(
        *PROFILE_KEY,
        "profiled_at",
        "row_count",
        array_size(array_except(baseline["names"], "names")).alias("removed_columns"),
        (col("row_count") - baseline["row_count"]).alias("row_growth"),
        inline(transform("stats", add_change_fields)),
    )


def column_version_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a column kept the same type and mode.

    Only profiles with a schema change are exploded. Each carries the count of its table's remaining profiles, including
    itself, so a version's profile count is the difference between that count at its start and at its end.
    """
    profile_keys = profiles.select(*TABLE_KEY, *PROFILE_ORDER)
    remaining_counts = ordered.with_running_aggregate(
        profile_keys,
        TABLE_KEY,
        _newest_first(),
        F.sum,
        {"remaining": lit(1).cast("long")},
    )
    paired = with_baseline(
        profiles.select(*profile_keys.columns, "schema_fields"), "schema_fields"
    )
    changes = _version_changes(paired).join(
        remaining_counts.select("profile_id", "remaining"), "profile_id"
    )
    events = checkpoint(
        changes.select(*profile_keys.columns, "remaining", inline("changes"))
    )

    column_key = [*TABLE_KEY, "column_name"]
    is_start = col("ended_by").isNull()
    remaining = col("remaining")
    # Within a profile, an end event sorts before a start event, so it gets the number of the version that it closes.
    order_by = [*PROFILE_ORDER, is_start]
    versioned = ordered.with_running_aggregate(
        events, column_key, order_by, F.sum, {"number": is_start.cast("long")}
    )
    return versioned.groupBy(
        *column_key,
        col("number").cast("int").alias("version_no"),
        "dtype",
        "field_mode",
    ).agg(
        F.min("profiled_at").alias("valid_from"),
        F.max(when(~is_start, col("profiled_at"))).alias("valid_to"),
        F.sum(when(is_start, remaining).otherwise(-remaining)).alias("profile_count"),
        F.max("ended_by").alias("ended_by"),
    )


def backtest(
    profiles: DataFrame, candidates: Mapping[str, Sequence[Decimal]]
) -> DataFrame:
    """Count the alerts each candidate ``null_rate`` or ``iqr_outlier`` threshold would have raised, per dataset."""
    stats = col("stats")
    predicates = {
        "null_rate": lambda threshold: nan_as_null(stats["null_rate"]) >= threshold,
        "iqr_outlier": lambda threshold: rules.crosses_fence(stats, threshold),
    }

    def evaluate_rule(rule: str, threshold: Decimal) -> Column:
        count = count_if(predicates[rule](float(threshold)))
        return struct(
            lit(rule).alias("anomaly_type"),
            lit(threshold).alias("threshold"),
            count.alias("fired"),
        )

    outcomes = array(
        *(
            evaluate_rule(rule, threshold)
            for rule, thresholds in candidates.items()
            for threshold in thresholds
        )
    )
    entries = explode_outer(
        findings.select_stats_fields("null_rate", *rules.NUMERIC_STATISTICS)
    )
    runs = (
        profiles.select(*PROFILE_KEY, entries.alias("stats"))
        .groupBy(*PROFILE_KEY)
        .agg(outcomes.alias("outcomes"))
    )
    table_totals = (
        runs.select(*TABLE_KEY, inline("outcomes"))
        .groupBy(*TABLE_KEY, "anomaly_type", "threshold")
        .agg(
            F.count("*").alias("runs"),
            F.sum("fired").alias("fired"),
            count_if(col("fired") > 0).alias("alerted"),
        )
    )
    return table_totals.groupBy("dataset", "anomaly_type", "threshold").agg(
        F.sum("runs").alias("run_count"),
        F.sum("fired").alias("finding_count"),
        F.sum("alerted").alias("alerted_runs"),
        count_if(col("alerted") > 0).alias("alerted_tables"),
    )


def _classify_schema_changes(paired: DataFrame) -> DataFrame:
    changed = paired.where(col("names") != col("baseline.names"))
    baseline_id = col("baseline.profile_id").alias("baseline_id")
    changes = unnest(
        changed,
        findings.diff_column_names("names", "baseline.names"),
        "profile_id",
        baseline_id,
        *TABLE_KEY,
    )
    return changes.withColumn("severity", rules.change_severity(col("change_kind")))


def _newest_first() -> list[Column]:
    """Return sort keys that reverse ``PROFILE_ORDER`` when sorted in ascending order."""
    return [bitwise_not(unix_micros("profiled_at")), bitwise_not("profile_id")]


def _version_changes(paired: DataFrame) -> DataFrame:
    """Return the profiles with a schema change, with ``changes`` listing the column versions they open and close.

    Closed versions record the reason in ``ended_by``.
    """
    fields = col("schema_fields")
    baseline_fields = coalesce("baseline.schema_fields", array())

    def open_version(new: Column) -> Column:
        return new.withField("ended_by", lit(None).cast("string"))

    def close_version(old: Column) -> Column:
        new = get(
            F.filter(fields, lambda field: field["column_name"] == old["column_name"]),
            0,
        )
        reason = (
            when(new.isNull(), "removed")
            .when(new["dtype"].eqNullSafe(old["dtype"]), "mode")
            .otherwise("type")
        )
        return old.withField("ended_by", reason)

    opened = transform(array_except(fields, baseline_fields), open_version)
    closed = transform(array_except(baseline_fields, fields), close_version)
    return paired.where(fields != baseline_fields).select(
        *TABLE_KEY, *PROFILE_ORDER, concat(opened, closed).alias("changes")
    )
