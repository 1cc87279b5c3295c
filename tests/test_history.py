"""Tests for change detection across saved profiles, using hand-computed expected results."""

from decimal import Decimal

from tablewatch.frames import create_local_df
from tablewatch.operators import history, lineage, registry
from tests.support import (
    at,
    audit_log,
    day,
    field,
    make_numeric_stats,
    profiles,
    record,
    saved,
    stats,
    collect_sorted_tuples,
)


def make_lineage_df(spark, *edges):
    rows = [("d", target, "d", source) for source, target in edges]
    return create_local_df(
        spark,
        rows,
        "dataset string, table_name string, source_dataset string, source_table string",
    )


def test_late_profile_is_ordered_by_event_time_but_skipped_in_arrival_order(spark):
    profiles_df = profiles(
        spark,
        [
            saved(1, at(1), "a"),
            saved(2, at(3), "a"),
            saved(3, at(2), "ab"),
            saved(4, at(3), "c"),
        ],
    )
    columns = ("profile_id", "baseline_id", "column_name", "change_kind")
    rename_changes = [(4, 2, "a", "removed"), (4, 2, "c", "added")]
    assert collect_sorted_tuples(history.schema_changes(profiles_df), *columns) == [
        (2, 3, "b", "removed"),
        (3, 1, "b", "added"),
        *rename_changes,
    ]
    assert (
        collect_sorted_tuples(history.schema_changes_on_arrival(profiles_df), *columns)
        == rename_changes
    )


def test_column_version_closes_on_type_change_mode_change_or_removal(spark):
    int_field = field("a", "INT64")
    required_field = field("a", "INT64", "REQUIRED")
    schemas = [
        ["a"],
        ["a"],
        [int_field],
        [required_field],
        [],
        [required_field],
        [required_field],
    ]
    versions_df = history.column_version_history(
        profiles(spark, [saved(n, at(n), fields) for n, fields in enumerate(schemas)])
    )
    assert collect_sorted_tuples(
        versions_df, "version_no", "valid_from", "valid_to", "profile_count", "ended_by"
    ) == [
        (1, at(0), at(2), 2, "type"),
        (2, at(2), at(3), 1, "mode"),
        (3, at(3), at(4), 1, "removed"),
        (4, at(5), None, 2, None),
    ]


def test_profile_drift_requires_large_mean_shift_or_new_top_value(spark):
    baseline_stats = [
        make_numeric_stats("three"),
        make_numeric_stats("four"),
        stats("text", top_values=["a"]),
        stats("unknown", top_values=[]),
    ]
    current_stats = [
        make_numeric_stats("three", mean=95.0),
        make_numeric_stats("four", mean=-10.0),
        stats("text", top_values=["A", "A", "a", None]),
        stats("unknown", top_values=["a"]),
        stats("unpaired", top_values=["a"]),
    ]
    drift_df = history.profile_drift(
        profiles(
            spark,
            [
                saved(1, at(1), columns=baseline_stats),
                saved(2, at(2), columns=current_stats),
            ],
        )
    )
    assert collect_sorted_tuples(
        drift_df, "column_name", "mean_shift", "new_top_values"
    ) == [("four", -4, 0), ("text", None, 1)]


def test_backtest_counts_findings_runs_and_tables(spark):
    sparse_stats = [stats("a", 0.1), stats("b", 0.3)]
    profiles_df = profiles(
        spark,
        [
            saved(1, at(), columns=sparse_stats),
            saved(2, at(), columns=sparse_stats),
            saved(3, at(), name="u"),
        ],
    )
    result_df = history.backtest(
        profiles_df, {"null_rate": [Decimal("0.1"), Decimal("0.5")]}
    )
    assert collect_sorted_tuples(
        result_df, "run_count", "finding_count", "alerted_runs", "alerted_tables"
    ) == [
        (3, 0, 0, 0),
        (3, 4, 2, 1),
    ]


def test_missed_runs(spark):
    monitors_df = create_local_df(
        spark, [("d", "t"), ("d", "never")], "dataset string, table_name string"
    )
    profiles_df = profiles(
        spark,
        [saved(n, at(n, hours=6)) for n in (-4, 2, 3, 20)]
        + [saved(99, at(), name="unregistered")],
    )
    gaps_df = registry.missed_runs(monitors_df, profiles_df, (day(0), day(5)))
    assert collect_sorted_tuples(gaps_df.drop("dataset")) == [
        ("never", day(0), day(5), 6, True, None),
        ("t", day(0), day(1), 2, False, at(-4, hours=6)),
        ("t", day(4), day(5), 2, True, at(3, hours=6)),
    ]


def test_downstream_impact_handles_cycles_and_excludes_source_table(spark):
    profiles_df = profiles(
        spark,
        [
            saved(n, at(n), column_names)
            for n, column_names in enumerate(["ab", "", "a", ""])
        ],
    )
    impact_df = lineage.downstream_impact(
        history.schema_changes(profiles_df),
        make_lineage_df(spark, "tx", "xy", "yt", "yz", "tz", "wt"),
    )
    assert collect_sorted_tuples(
        impact_df, "removed_columns", "table_name", "hops"
    ) == [(2, "x", 1), (2, "y", 2), (2, "z", 1)]


def test_root_causes_traverses_only_tables_with_same_day_failures(spark):
    records = [record(at(), "[]", (1, 1), name) for name in "abcdxyq"] + [
        record(at(1), "[]", (1, 1), "p")
    ]
    causes_df = lineage.root_causes(
        audit_log(spark, records),
        make_lineage_df(spark, "aa", "ac", "bc", "cd", "xy", "yx", "ap", "pq"),
    )
    assert collect_sorted_tuples(
        causes_df, "table_name", "root_count", "root_table", "hops"
    ) == [
        ("a", 1, "a", 0),
        ("b", 1, "b", 0),
        ("c", 2, "a", 1),
        ("d", 2, "a", 2),
        ("p", 1, "p", 0),
        ("q", 1, "q", 0),
        ("x", 0, None, None),
        ("y", 0, None, None),
    ]
