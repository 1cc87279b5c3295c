"""Tests for audit log summaries, with hand-computed expected results."""

import json

from tablewatch.operators import trends
from tests.support import at, audit_log, day, record, collect_sorted_tuples


def make_details_json(*severities, kind="null_rate"):
    return json.dumps([{"type": kind, "severity": severity} for severity in severities])


def test_gate_history_uses_latest_daily_run_and_passes_days_without_records(spark):
    critical_counts = {at(0): 2, at(1): 1, at(2): 5, at(2, hours=9): 0, at(3): 1}
    audit_df = audit_log(
        spark,
        [
            record(created_at, "[]", (5, count))
            for created_at, count in critical_counts.items()
        ]
        * 2,
    )
    history = collect_sorted_tuples(
        trends.gate_history(audit_df, (day(0), day(4))),
        "dt",
        "critical_total",
        "failing_streak",
    )
    assert [row[1:] for row in history] == [(2, 1), (1, 2), (0, 0), (1, 1), (0, 0)]


def test_one_day_gap_starts_new_incident(spark):
    records = [
        record(at(0), make_details_json("low", "high")),
        record(at(1), make_details_json("medium")),
        record(at(1, hours=1), make_details_json("CRITICAL")),
        record(at(3), make_details_json("odd")),
    ]
    incidents_df = trends.incidents(audit_log(spark, records * 2))
    assert collect_sorted_tuples(
        incidents_df,
        "incident_no",
        "column_name",
        "day_count",
        "record_count",
        "worst_severity",
    ) == [
        (1, None, 2, 3, "high"),
        (2, None, 1, 1, None),
    ]


def test_scorecard_counts_distinct_days_and_breaks_ties_by_name(spark):
    records = [
        record(at(0), make_details_json("low", "odd", kind="b"), name="x"),
        record(at(0), make_details_json("critical", "low", kind="a"), name="y"),
        record(at(1), make_details_json("low", "low", "low", kind=None), dataset="e"),
    ]
    scorecard_df = trends.scorecard(audit_log(spark, records * 2)).where(
        "scope <> 'table'"
    )
    assert collect_sorted_tuples(
        scorecard_df,
        "dataset",
        "record_count",
        "finding_count",
        "low_findings",
        "days_affected",
        "top_type",
    ) == [
        (None, 3, 7, 5, 2, "a"),
        ("d", 2, 4, 2, 1, "a"),
        ("e", 1, 3, 3, 1, None),
    ]
