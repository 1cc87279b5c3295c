"""Build anomaly reports from profiles: one row per table and run, with ordered anomalies. Clean runs are included."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    lit,
    sort_array,
    when,
)

from tablewatch.frames import (
    checkpoint_with,
    join_lookup,
    checkpoint_and_measure,
    unnest,
    with_computed_column,
)
from tablewatch.functions import clock, findings, rules, wording
from tablewatch.functions.values import nan_as_null
from tablewatch.limits import NULL_WARNING, Limits
from tablewatch.operators import history, loads, profile, registry, volume
from tablewatch.sources.warehouse import TABLE_KEY, Table

RUN_KEY = [*TABLE_KEY, "run_id"]

ANOMALIES_SCHEMA = (
    "array<struct<anomaly_type string, column_name string, severity string, metric_value double, threshold double, "
    "description string>>"
)


@dataclass(frozen=True)
class Checks:
    """Configuration for table checks.

    Attributes:
        limits: Default thresholds for tables without overrides.
        date_column: Date column for the volume check. If omitted, ``created_at`` is used where a table has it, and
            the check is skipped for other tables.
        profiler: Computes column profiles from tables. Can be replaced with a full, sampled or approximate profiler.
        zscore: Enables the three-sigma (z-score) rule.
        whole_table_volume: Compares the total row count, instead of the last complete day's, with the daily mean.
        monitors: Registry of per-table threshold overrides.
    """

    limits: Limits = Limits()
    date_column: str | None = None
    profiler: profile.Profiler = profile.rule_inputs
    zscore: bool = False
    whole_table_volume: bool = False
    monitors: DataFrame | None = None


def column_findings(limits: Limits = Limits(), fresh: bool = False) -> list[Column]:
    """Return the detectors that need only a saved or ``fresh`` profile: null rates, then outliers."""
    return [
        findings.null_findings(limits.null_warning, limits.null_critical),
        findings.outlier_findings(fresh),
    ]


def volume_findings(limits: Limits = Limits()) -> Column:
    """Return the volume detector, which requires a ``volume`` column."""
    return findings.volume_findings(
        col("volume"), limits.lookback_days, limits.drop_fraction, limits.spike_ratio
    )


def build_reports(profiles: DataFrame, detectors: Sequence[Column]) -> DataFrame:
    """Add ``run_id``, ``anomalies`` in detector order, ``anomaly_count``, ``critical_count`` and ``has_anomalies``."""
    anomalies_df = with_computed_column(profiles, "anomalies", concat(*detectors))
    return anomalies_df.withColumns(
        {
            "run_id": clock.run_id("profiled_at"),
            "anomaly_count": array_size("anomalies").cast("long"),
            "critical_count": findings.count_severity("anomalies", "critical"),
            "has_anomalies": array_size("anomalies") > 0,
        }
    )


def check_tables(
    tables: Sequence[Table],
    run_time: datetime,
    config: Checks = Checks(),
    saved_profiles: DataFrame | None = None,
) -> DataFrame:
    """Profile the tables and report on each. A table's latest saved profile, if any, is its schema baseline."""
    monitors = _filter_by_tables(tables, config.monitors)
    profiles = registry.with_limits(
        profile.table_profiles(tables, run_time, config.profiler),
        monitors,
        config.limits,
    )
    enriched_df = profiles.join(
        _compute_volumes(tables, run_time, config, monitors), TABLE_KEY, "left"
    )
    detectors = [
        findings.null_findings(col("null_warning"), col("null_critical")),
        findings.outlier_findings(fresh=True),
        *([findings.zscore_findings()] if config.zscore else []),
        findings.volume_findings(
            col("volume"),
            col("lookback_days"),
            col("drop_fraction"),
            col("spike_ratio"),
        ),
        findings.schema_findings(
            "schema_fields.column_name", "previous_schema.column_name"
        ),
    ]
    return build_reports(
        _with_previous_schema(enriched_df, _filter_by_tables(tables, saved_profiles)),
        detectors,
    )


def check_saved_profiles(
    profiles: DataFrame, load_notices: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Check each saved profile's columns, its previous day's volume and schema drift since the previous profile."""
    day_key = [*TABLE_KEY, "dt"]
    runs = profiles.select(
        *history.PROFILE_KEY,
        "profiled_at",
        history.column_names(),
        date_sub(clock.utc_day("profiled_at"), 1).alias("dt"),
        # Run the column checks first, so that the shuffles carry a few findings instead of all the statistics.
        concat(*column_findings(limits)).alias("findings"),
    )
    days, date_range = checkpoint_with(
        runs.select(*day_key).distinct(), first=F.min("dt"), last=F.max("dt")
    )
    start_date, end_date = (
        lit(date_range[bound]).cast("date") for bound in ("first", "last")
    )
    notices = load_notices.where(
        col("dt").between(date_sub(start_date, limits.lookback_days), end_date)
    )
    volumes = volume.volume_by_day(loads.daily_volumes(notices), limits.lookback_days)
    verdict = rules.volume_verdict(
        col("volume.ratio"), limits.drop_fraction, limits.spike_ratio
    )
    volume_anomalies = checkpoint_and_measure(
        volumes.where(verdict.isin("drop", "spike")).join(
            days.rows, day_key, "left_semi"
        )
    )

    enriched_df = join_lookup(
        history.with_baseline(runs, "names"), volume_anomalies, day_key, "left"
    )
    detectors = [
        col("findings"),
        volume_findings(limits),
        findings.schema_findings("names", "baseline.names"),
    ]
    return build_reports(enriched_df, detectors).drop(
        "findings", "names", "baseline", "dt", "volume"
    )


def find_null_issues(
    profiles: DataFrame, *keep_cols: str, limit: Column | float = NULL_WARNING
) -> DataFrame:
    """Return a ``message`` for each column whose null rate exceeds ``limit``. Unlike for anomalies, equality passes."""
    rates = unnest(
        profiles, findings.select_stats_fields("null_rate"), *keep_cols
    ).where(nan_as_null("null_rate") > limit)
    return rates.withColumn(
        "message",
        wording.format_null_issue(col("column_name"), col("null_rate"), lit(limit)),
    ).drop("seq")


def evaluate_quality_gate(reports: DataFrame) -> DataFrame:
    """Return one row with the quality gate verdict for a run's reports and the tables that failed."""
    critical_total = coalesce(F.sum("critical_count"), lit(0))
    failing_tables = sort_array(
        collect_list(when(col("critical_count") > 0, col("table_name")))
    )
    return reports.agg(
        count("*").cast("int").alias("tables_checked"),
        critical_total.alias("critical_total"),
        array_join(failing_tables, ",").alias("failing_tables"),
        rules.gate_verdict(critical_total).alias("verdict"),
    )


def _filter_by_tables(
    tables: Sequence[Table], records: DataFrame | None
) -> DataFrame | None:
    """Prefilter records by table name only, using a predicate that can be pushed down to the scan."""
    return (
        None
        if records is None
        else records.where(col("table_name").isin([table.name for table in tables]))
    )


def _compute_volumes(
    tables: Sequence[Table],
    run_time: datetime,
    config: Checks,
    monitors: DataFrame | None,
) -> DataFrame:
    """Compute the ``volume`` of each table that has a date column."""
    day = clock.last_complete_day(run_time)
    lookback = col("lookback_days")
    end_date = None if config.whole_table_volume else day
    max_lookback = registry.max_lookback_days(monitors, config.limits)
    counts = volume.history_counts(
        tables, day, end_date, max_lookback, config.date_column
    )
    daily_counts = registry.with_limits(counts, monitors, config.limits)
    if config.whole_table_volume:
        return volume.whole_table_volumes(
            daily_counts, profile.row_counts(tables), day + timedelta(days=1), lookback
        )
    return volume.volume_on(daily_counts, day, lookback)


def _with_previous_schema(
    profiles: DataFrame, saved_profiles: DataFrame | None
) -> DataFrame:
    if saved_profiles is None:
        return profiles.withColumn(
            "previous_schema", lit(None).cast(profile.SCHEMA_FIELDS)
        )
    baselines = history.latest_profiles(saved_profiles).select(
        *TABLE_KEY, col("schema_fields").alias("previous_schema")
    )
    return profiles.join(baselines, TABLE_KEY, "left")
