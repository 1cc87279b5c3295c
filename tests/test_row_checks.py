"""Tests for row-level data quality checks, with hand-computed expected results."""

import pytest

from tablewatch.frames import create_local_df
from tablewatch.operators import consistency, drift, duplicates, outliers
from tests.support import NAN, at, day, table, collect_sorted_tuples

SUNDAY, MONDAY = day(1), day(2)


def test_distribution_drift_handles_tied_values(spark):
    weeks = {
        SUNDAY: [0.0, 1.0, 2.0, 3.0, NAN],
        MONDAY: [-0.0, 3.0, 3.0],
        day(30): [9.0],
    }
    df = create_local_df(
        spark,
        [(dt, x) for dt, values in weeks.items() for x in values],
        "dt date, x double",
    )
    assert collect_sorted_tuples(drift.distribution_drift(df, "dt", ["x"])) == [
        ("x", MONDAY, 3, 4, 3, 1.5, pytest.approx(5 / 12))
    ]


def test_category_drift(spark):
    weeks = {SUNDAY: ["a", "a", "b", ""], MONDAY: ["a", "A", None]}
    df = create_local_df(
        spark,
        [(dt, x) for dt, values in weeks.items() for x in values],
        "dt date, x string",
    )
    assert collect_sorted_tuples(drift.category_drift(df, "dt", ["x"])) == [
        ("x", MONDAY, 2, 1, 2, 0.5)
    ]


def test_detects_segment_anomaly_masked_by_daily_null_rate(spark):
    source_table = table(
        spark,
        [(MONDAY, "web", 1.0)] * 24 + [(MONDAY, None, NAN)],
        "day date, channel string, x double",
    )
    anomalies_df = drift.segment_null_anomalies(source_table, "day", "channel")
    assert collect_sorted_tuples(
        anomalies_df, "channel", "column_name", "day_null_rate", "is_hidden"
    ) == [(None, "x", 0.04, True)]


def test_json_members_are_compared_with_last_parseable_day(spark):
    # The truncated JSON object is synthetic test data.
    json_by_day = {
        0: '{"a.b": null, "c": {"inner": 1}}',
        1: '{"cut": 1, "of',
        4: '{"c": 1, "c": 2, "C": 3}',
        5: "{}",
    }
    df = create_local_df(
        spark,
        [(day(n), text) for n, text in json_by_day.items()] * 2,
        "dt date, extras string",
    )
    changes_df = drift.json_member_changes(df, "dt", ["extras"])
    assert collect_sorted_tuples(
        changes_df, "baseline_dt", "member_name", "change_kind", "row_count"
    ) == [
        (day(0), "C", "added", 2),
        (day(0), "a.b", "removed", 2),
        (day(4), "C", "removed", 2),
        (day(4), "c", "removed", 2),
    ]


def test_counts_exact_duplicates_and_key_conflicts_separately(spark):
    rows = [
        (1, 0.0),
        (1, -0.0),
        (2, NAN),
        (2, NAN),
        (2, None),
        (3, 5.0),
        (None, 1.0),
        (None, 1.0),
    ]
    assert collect_sorted_tuples(
        duplicates.key_counts(create_local_df(spark, rows, "id int, x double"), "id")
    ) == [(8, 5, 2, 3, 2, 1, 3)]


def test_group_outlier_fences_require_twenty_values(spark):
    rows = [
        (group, 1.0)
        for group, size in (("enough", 20), ("few", 19), (None, 30))
        for _ in range(size)
    ]
    fences_df = outliers.group_fences(
        create_local_df(spark, [*rows, ("few", NAN)], "kind string, x double"),
        "kind",
        "x",
    )
    assert collect_sorted_tuples(fences_df, "kind") == [(None,), ("enough",)]


def test_orphan_counts_ignore_null_and_duplicate_parent_keys(spark):
    child = table(spark, [(1,), (9,), (9,), (None,)], "id int")
    parent = table(spark, [(1,), (1,), (None,)], "code int", "parent")
    counts_df = consistency.count_orphan_keys(child, "id", parent, "code")
    assert collect_sorted_tuples(
        counts_df, "linked_rows", "orphan_rows", "orphan_keys"
    ) == [(3, 2, 1)]


def test_spelling_variants_report_most_common_spelling(spark):
    source_table = table(
        spark,
        [(text,) for text in ("paid", "paid", "Paid", "paid\t", "void", None)],
        "status string",
    )
    variants_df = consistency.find_spelling_variants([source_table])
    assert collect_sorted_tuples(variants_df, "value", "usual_value") == [
        ("Paid", "paid"),
        ("paid\t", "paid"),
    ]


def test_load_delays(spark):
    rows = [(at(seconds=-delay), at()) for delay in range(101)] + [(None, at())]
    delays_df = consistency.compute_load_delays(
        create_local_df(spark, rows, "made timestamp, loaded timestamp"),
        "made",
        "loaded",
    )
    assert collect_sorted_tuples(delays_df) == [(day(0), 101, 50, 95, 99)]
