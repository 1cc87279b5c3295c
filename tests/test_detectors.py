"""Tests for the boundary conditions of each detection rule and the reports built from their findings."""

import math

import pytest
from pyspark.sql.functions import col

from tablewatch.frames import create_local_df, unnest
from tablewatch.functions import findings
from tablewatch.limits import Limits
from tablewatch.operators import detect, profile, registry, sketches, volume
from tablewatch.sources.warehouse import Table
from tests.support import (
    NAN,
    at,
    collect_by_key,
    day,
    collect_dicts,
    field,
    make_numeric_stats,
    profiles,
    saved,
    stats,
    table,
    collect_sorted_tuples,
)


def found(spark, detector, *column_stats):
    return collect_by_key(
        unnest(profiles(spark, [saved(1, at(), columns=column_stats)]), detector),
        "column_name",
    )


def test_null_rate_thresholds_are_inclusive(spark):
    rates = [0, 0.0499, 0.05, 0.10, 0.1999, 0.20, 0.25, NAN, None]
    anomalies = found(
        spark, findings.null_findings(), *(stats(str(rate), rate) for rate in rates)
    )
    assert {
        name: (row["severity"], row["threshold"]) for name, row in anomalies.items()
    } == {
        **dict.fromkeys(["0.05", "0.1", "0.1999"], ("medium", 0.05)),
        **dict.fromkeys(["0.2", "0.25"], ("critical", 0.2)),
    }
    assert (
        anomalies["0.25"]["description"]
        == "0.25 is missing in 25.0% of rows; the limit is 20%."
    )


def test_null_issue_threshold_is_exclusive(spark):
    column_stats = [
        stats("on", 0.05),
        stats("above", 0.0501),
        stats("clean"),
        stats("empty", NAN),
    ]
    issues_df = detect.find_null_issues(
        profiles(spark, [saved(1, at(), columns=column_stats)])
    )
    assert collect_sorted_tuples(issues_df, "message") == [
        ("above is missing in 5.0% of rows; at most 5% may be.",)
    ]


def test_outlier_rule(spark):
    anomalies = found(
        spark,
        findings.outlier_findings(),
        make_numeric_stats("both", min_val=5.0, max_val=95.0),
        make_numeric_stats("below", min_val=5.0, max_val=70.0),
        make_numeric_stats("equal quartiles", p25=50.0, p75=50.0),
        make_numeric_stats("on the fences", min_val=10.0, max_val=90.0),
        make_numeric_stats("constant", max_val=95.0, std=0.0),
        make_numeric_stats("one value", max_val=95.0, std=NAN),
        stats("text"),
    )
    assert {
        name: (row["severity"], row["metric_value"], row["threshold"])
        for name, row in anomalies.items()
    } == {
        "both": ("low", 95, 90),
        "below": ("low", 70, 90),
        "equal quartiles": ("low", 80, 50),
    }
    assert "10.00 and 90.00" in anomalies["below"]["description"]


@pytest.mark.parametrize(
    "profiler", [profile.rule_inputs, sketches.approximate_profiles]
)
def test_infinite_values_are_outliers(spark, profiler):
    rows = [(float(n), float(n), math.inf) for n in range(20)] + [
        (math.inf,) * 3,
        (1.0, -math.inf, math.inf),
    ]
    monitored_table = table(spark, rows, "one double, two double, constant double")
    reports_df = detect.check_tables(
        [monitored_table], at(), detect.Checks(profiler=profiler)
    )
    assert collect_sorted_tuples(reports_df, "anomalies.column_name") == [
        (["one", "two"],)
    ]


def test_outlier_rule_requires_mean_even_with_infinite_stddev(spark):
    column_stats = [
        make_numeric_stats(str(mean), mean=mean, std=math.inf, max_val=math.inf)
        for mean in (None, math.nan, math.inf)
    ]
    assert list(found(spark, findings.outlier_findings(), *column_stats)) == ["inf"]


def test_zscore_rule_requires_more_than_three_stddevs(spark):
    column_stats = [
        make_numeric_stats("three", max_val=95.0),
        make_numeric_stats("four", min_val=-10.0),
        make_numeric_stats("flat", std=0.0),
    ]
    anomalies = found(spark, findings.zscore_findings(), *column_stats)
    assert {name: row["metric_value"] for name, row in anomalies.items()} == {"four": 4}


def test_volume_rule(spark):
    rows = [
        ("d", str(row_count), day(offset), 100)
        for row_count in (0, 69, 70, 200, 201)
        for offset in (-1, -3, -7)
    ]
    rows += [
        ("d", str(row_count), day(0), row_count) for row_count in (69, 70, 200, 201)
    ]
    rows += [("d", "short history", day(offset), 100) for offset in (-1, -2, -8)]
    volumes_df = volume.volume_on(
        create_local_df(spark, rows, volume.DAILY_SCHEMA), day(0)
    )
    anomalies_df = unnest(volumes_df, detect.volume_findings())
    assert collect_sorted_tuples(
        anomalies_df, "metric_value", "severity", "threshold", "description"
    ) == [
        (0, "critical", 0.7, "0 rows arrived, 100% short of the 7-day mean of 100."),
        (0.69, "critical", 0.7, "69 rows arrived, 31% short of the 7-day mean of 100."),
        (2.01, "high", 2, "201 rows arrived, 2.0 times the 7-day mean of 100."),
    ]


@pytest.mark.parametrize(
    "before, after, changes",
    [
        ("ab", "abc", [("c", "medium")]),
        ("abc", "ab", [("c", "critical")]),
        ("ab", "ba", []),
        ("a", "A", [("A", "medium"), ("a", "critical")]),
        ("", "a", [("a", "medium")]),
        (None, "ab", []),
    ],
)
def test_schema_rule(spark, before, after, changes):
    rows = [(None if before is None else list(before), list(after))]
    schemas_df = create_local_df(
        spark, rows, "before array<string>, after array<string>"
    )
    assert (
        collect_sorted_tuples(
            unnest(schemas_df, findings.schema_findings("after", "before")),
            "column_name",
            "severity",
        )
        == changes
    )


def test_reports_count_anomalies_and_include_clean_runs(spark):
    runs = [
        saved(1, at(), columns=[make_numeric_stats("x")]),
        saved(2, at(), columns=[stats("a", 0.1), stats("b", 0.5)]),
    ]
    reports_df = detect.build_reports(profiles(spark, runs), detect.column_findings())
    assert collect_sorted_tuples(
        reports_df, "run_id", "anomaly_count", "critical_count", "has_anomalies"
    ) == [
        ("qc_20250301_000000", 0, 0, False),
        ("qc_20250301_000000", 2, 1, True),
    ]


def test_all_detectors_run_in_order_against_latest_baseline(spark):
    rows = [(999 if n == 0 else n % 3, None, at(-2 - n % 3)) for n in range(30)]
    monitored_table = table(spark, rows, "x int, blank string, created_at timestamp")
    baselines = [
        saved(1, at(-1), ["gone", field("x", "OTHER"), "created_at"]),
        saved(2, at(-5), ["older"]),
        saved(3, at(0), ["namesake"], dataset="other"),
    ]
    (report,) = collect_dicts(
        detect.check_tables(
            [monitored_table],
            at(hours=6),
            detect.Checks(zscore=True),
            profiles(spark, baselines),
        )
    )
    assert [
        (anomaly["anomaly_type"], anomaly["column_name"])
        for anomaly in report["anomalies"]
    ] == [
        ("null_rate", "blank"),
        ("iqr_outlier", "x"),
        ("zscore", "x"),
        ("volume_drift", None),
        ("schema_change", "blank"),
        ("schema_change", "gone"),
    ]
    assert report["previous_schema"] == baselines[0]["schema_fields"]


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_daily_counts_supports_custom_date_column(spark, kind):
    df = create_local_df(
        spark, [(day(-days_ago),) for days_ago in range(4)], "d date"
    ).select(col("d").cast(kind).alias("a.b"))
    counts_df = volume.daily_counts([Table("d", "t", df)], "a.b", day(-2), day(-1))
    assert collect_sorted_tuples(counts_df, "dt", "row_count") == [
        (day(-2), 1),
        (day(-1), 1),
    ]


def test_date_column_is_required_only_when_configured(spark):
    undated_table = table(spark, [("text",)], "created_at string")
    assert collect_sorted_tuples(
        detect.check_tables([undated_table], at()), "has_anomalies"
    ) == [(False,)]
    with pytest.raises(ValueError, match="shipped_at"):
        detect.check_tables(
            [undated_table], at(), detect.Checks(date_column="shipped_at")
        )


def test_only_critical_anomalies_fail_quality_gate(spark):
    reports_df = create_local_df(
        spark,
        [("b", 2), ("c", 0), ("a", 1)],
        "table_name string, critical_count bigint",
    )
    assert collect_sorted_tuples(detect.evaluate_quality_gate(reports_df)) == [
        (3, 3, "a,b", "failed")
    ]
    assert collect_sorted_tuples(
        detect.evaluate_quality_gate(reports_df.where("critical_count = 0"))
    ) == [(1, 0, "", "passed")]


@pytest.mark.parametrize(
    "choice",
    [
        {"lookback_days": 0},
        {"lookback_days": 91},
        {"lookback_days": 1.5},
        {"null_warning": 1.1},
    ],
)
def test_rejects_out_of_range_limits(choice):
    with pytest.raises(ValueError, match=next(iter(choice))):
        Limits(**choice)


def test_registered_tables_use_per_table_limits(spark):
    rows = [
        (None if days_ago == 1 else "x", at(-days_ago))
        for days_ago in (1, 2, 3, 4, 20, 20, 20, 20, 20, 20)
    ]
    tables = [
        table(spark, rows, "note string, created_at timestamp", name)
        for name in ("own", "default")
    ]
    monitors_df = create_local_df(
        spark, [("d", "own", 30, 0.15, None, NAN, None)], registry.MONITORS_SCHEMA
    )
    reports_df = detect.check_tables(tables, at(), detect.Checks(monitors=monitors_df))
    assert collect_sorted_tuples(
        reports_df, "table_name", "anomalies.anomaly_type"
    ) == [
        ("default", ["null_rate"]),
        ("own", ["volume_drift"]),
    ]


def test_whole_table_volume_compares_total_rows_with_recent_and_future_days(spark):
    monitored_table = table(
        spark, [(at(offset),) for offset in (-99, -8, -7, 0, 5)], "created_at timestamp"
    )
    reports_df = detect.check_tables(
        [monitored_table], at(hours=6), detect.Checks(whole_table_volume=True)
    )
    assert collect_sorted_tuples(
        unnest(reports_df, "anomalies"), "severity", "metric_value"
    ) == [("high", 5)]
