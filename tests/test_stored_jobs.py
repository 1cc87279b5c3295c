"""Tests for batch jobs that persist tables: their output, idempotency, and independence from batching and order."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tablewatch.frames import create_local_df
from tablewatch.operators import alerts
from tablewatch.plans import backfill, follow_up, housekeeping
from tablewatch.plans.backlog import RequestBacklog
from tablewatch.plans.current_profiles import CurrentProfiles
from tablewatch.plans.daily_profiles import DailyProfiles
from tablewatch.plans.publish import GatedTable
from tests.support import (
    NAN,
    at,
    audit_log,
    day,
    profiles,
    record,
    saved,
    stats,
    table,
    collect_sorted_tuples,
)

FINDING = '[{"type": "null_rate", "col": "a", "desc": "text", "severity": "medium"}]'


def test_backfill_overwrites_only_requested_days(spark, output):
    def make_orders(note):
        return table(
            spark,
            [(note, at(offset)) for offset in (-1, 0, 1)],
            "note string, created_at timestamp",
        )

    assert collect_sorted_tuples(
        backfill.backfill(make_orders(None), day(-1), day(2), output),
        "dt",
        "anomaly_type",
        "row_count",
    ) == [
        *((day(offset), "null_rate", 1) for offset in (-1, 0, 1)),
        (day(2), "volume_drift", 0),
    ]
    assert collect_sorted_tuples(
        backfill.backfill(make_orders("mended"), day(-1), day(0), output), "dt"
    ) == [(day(1),), (day(2),)]
    with pytest.raises(ValueError):
        backfill.backfill(make_orders(None), day(1), day(0), output)


def test_late_rows_are_merged_into_daily_profiles(spark, output):
    daily_profiles = DailyProfiles(output, ["x"], "dt", "loaded_at")

    def merge(batch_name, load_day, *rows):
        daily_profiles.merge(
            batch_name,
            create_local_df(
                spark,
                [(*row, at(load_day)) for row in rows],
                "dt date, x double, loaded_at timestamp",
            ),
        )

    merge("first", 1, (day(-40), 7.0), (day(0), 0.0), (day(0), NAN), (None, 1.0))
    merge("undated", 2, (None, 1.0))
    unaffected_files = daily_profiles.profiles.read(["2025-01-01"]).inputFiles()
    for _ in range(2):
        merge("second", 9, (day(0), -0.0), (day(0), 3.0), (day(8), None))
    assert collect_sorted_tuples(
        daily_profiles.profiles.read(),
        "dt",
        "row_count",
        "null_count",
        "cardinality",
        "mean",
        "last_loaded_at",
    ) == [
        (day(-40), 1, 0, 1, 7, at(1)),
        (day(0), 4, 1, 2, 1, at(9)),
        (day(8), 1, 1, 0, None, at(9)),
    ]
    assert daily_profiles.profiles.read(["2025-01-01"]).inputFiles() == unaffected_files


def test_current_profiles_delete_columns_and_ignore_late_arrivals(spark, output):
    current = CurrentProfiles(output)
    first = [
        saved(1, at(1), columns=[stats("a"), stats("b")]),
        saved(2, at(1), columns=[stats("x")], name="emptied"),
    ]
    second = [
        saved(3, at(5), columns=[stats("c", NAN), stats("a", 0.5)]),
        saved(4, at(5), name="emptied"),
    ]
    late = [
        saved(5, at(3), columns=[stats("late")], name=name) for name in ("t", "emptied")
    ]
    for batch in (first, second, late, first):
        current.merge(profiles(spark, batch))
    assert collect_sorted_tuples(
        current.columns(), "ordinal", "column_name", "profile_id", "null_rate"
    ) == [
        (1, "c", 3, None),
        (2, "a", 3, 0.5),
    ]


def test_small_merge_preserves_files_and_compaction_limits_partition_count(
    spark, output, monkeypatch
):
    monkeypatch.setattr("tablewatch.plans.current_profiles.PARTS_PER_TIER", 3)
    current = CurrentProfiles(output)
    current.merge(profiles(spark, [saved(n, at(), name=f"t{n}") for n in range(100)]))
    original_files = set(current.table.read().inputFiles())
    for step in range(1, 10):
        current.merge(profiles(spark, [saved(100 + step, at(step % 5), name="t0")]))
        assert step > 1 or original_files < set(current.table.read().inputFiles())
    assert current.table.parts == ["0-0", "2-0"]
    assert collect_sorted_tuples(current.read(), "profile_id") == [
        (n,) for n in (*range(1, 100), 109)
    ]


@pytest.mark.parametrize("order", [(0, 10, 20), (20, 10, 0, 10)])
def test_quality_gate_quarantines_failed_deliveries_and_upserts_the_rest(
    spark, output, order
):
    deliveries = {
        0: [(1, "new", 5.0, "a"), (2, "new", 6.0, "b"), (None, "new", 7.0, "c")],
        10: [
            (1, "paid", 5.0, "d"),
            (1, "paid", NAN, "e"),
            (1, None, 9.0, "f"),
            *[(3, "new", 1.0, "g")] * 3,
        ],
        20: [(2, "void", None, "h"), *[(4, "new", 1.0, "i")] * 4],
    }
    schema = "id int, status string, amount double, note string, loaded_at timestamp"
    batches = {
        load_day: create_local_df(spark, [(*row, at(load_day)) for row in rows], schema)
        for load_day, rows in deliveries.items()
    }
    gated_table = GatedTable(
        output, batches[0].schema, "id", "loaded_at", ["amount"], ["status", "amount"]
    )
    for load_day in order:
        gated_table.publish(str(load_day), batches[load_day])

    assert collect_sorted_tuples(
        gated_table.published.read(), "id", "note", "loaded_at", "first_loaded_at"
    ) == [
        (1, "d", at(10), at(0)),
        (2, "b", at(0), at(0)),
        (3, "g", at(10), at(10)),
    ]
    expected_verdicts = [(day(0), "passed"), (day(10), "passed"), (day(20), "failed")]
    assert (
        collect_sorted_tuples(gated_table.verdicts.read(), "load_dt", "verdict")
        == expected_verdicts
    )
    assert collect_sorted_tuples(
        gated_table.quarantine.read(), "note", "reason", "failing_columns"
    ) == [
        ("c", "missing_key", []),
        *((note, "held_delivery", ["amount"]) for note in "hiiii"),
    ]


def test_outlier_quarantine_and_clean_table_preserve_all_rows(spark, output):
    rows = (
        [(n, float(n), 1, None) for n in range(20)]
        + [(99, -99.0, 1, None)] * 2
        + [(None, NAN, 1, None)]
    )
    df = create_local_df(spark, rows, "a int, b double, constant int, blank int")
    quarantined_df, clean_df = follow_up.quarantine_outliers(df, df.columns, output)
    assert (
        collect_sorted_tuples(quarantined_df, "a", "faults.column_name", "faults.side")
        == [(99, ["a", "b"], ["above", "below"])] * 2
    )
    assert repr(
        collect_sorted_tuples(clean_df.unionByName(quarantined_df.drop("faults")))
    ) == repr(collect_sorted_tuples(df))


def test_audit_log_validation_keeps_invalid_records_intact(spark, output):
    # The truncated details JSON is synthetic test data.
    records = [record(at(1), FINDING)] * 2 + [
        record(at(2), FINDING[:20]),
        record(at(3), FINDING, (1, 1)),
    ]
    findings_df, invalid_df = housekeeping.validate_audit_log(
        audit_log(spark, records), output
    )
    assert collect_sorted_tuples(
        findings_df, "created_at", "seq", "anomaly_type", "severity"
    ) == [(at(1), 1, "null_rate", "medium")]
    assert collect_sorted_tuples(
        invalid_df, "problem", "anomaly_details", "llm_explanation"
    ) == [
        ("critical_count", FINDING, "explanation"),
        ("unreadable", FINDING[:20], "explanation"),
    ]


def test_compaction_removes_only_duplicates_and_is_idempotent(spark, output):
    records = [
        record(at(offset), "[", dataset=name, run_id="same")
        for offset in (-2, -1, 1)
        for name in ("a/b", "")
    ]
    df = audit_log(spark, records * 3).repartition(8)
    log = housekeeping.CompactedAuditLog(output)
    for _ in range(2):
        log.appended.append(df)
    log.compact()
    files = set(log.read().inputFiles())
    assert len(files) == len({Path(file).parent for file in files}) == 4
    assert collect_sorted_tuples(log.read()) == collect_sorted_tuples(df.distinct())
    log.compact()
    assert set(log.read().inputFiles()) == files

    new_df = audit_log(spark, [record(at(2), "[", dataset="a/b")])
    log.appended.append(new_df)
    assert collect_sorted_tuples(log.read()) == collect_sorted_tuples(
        df.distinct().union(new_df)
    )
    log.appended.append(
        df.where((col("created_at") == at(1)) & (col("dataset") == "a/b"))
    )
    log.compact()
    assert (
        collect_sorted_tuples(log.read())
        == collect_sorted_tuples(df.distinct().union(new_df))
        and len(files & set(log.read().inputFiles())) == 3
    )


def test_backlog_stores_rejected_requests_with_reason(spark, output):
    bodies = [
        f'{{"project_id": "p", "dataset": "d", "table": "{name}"}}'
        for name in ("t", "T")
    ] + ["{", None]
    raw_df = create_local_df(
        spark,
        [(n, at(), body) for n, body in enumerate(bodies)] * 2,
        "request_id bigint, received_at timestamp, body string",
    )
    backlog = RequestBacklog(output)
    for _ in range(2):
        backlog.serve(raw_df, [table(spark, [(None,)], "x int")])
    assert collect_sorted_tuples(
        backlog.responses.read(), "request_id", "full_name", "critical_count"
    ) == [(0, "d.t", 1)]
    assert collect_sorted_tuples(
        backlog.rejected.read(), "request_id", "first_error", "body"
    ) == [
        (1, "unwatched_table", bodies[1]),
        (2, "body", "{"),
        (3, "body", None),
    ]


def test_each_served_request_is_explained_alerted_and_audited_once_in_its_project(
    spark, output
):
    requested_tables = [
        ("p", "t"),
        ("p", "t"),
        ("", "t"),
        ("é/" * 300, "t"),
        ("p", "clean"),
    ]
    rows = [
        (n, at(), f'{{"project_id": "{project}", "dataset": "d", "table": "{name}"}}')
        for n, (project, name) in enumerate(requested_tables)
    ]
    raw_df = create_local_df(
        spark, rows, "request_id bigint, received_at timestamp, body string"
    )
    # The email address is a test placeholder.
    settings_df = create_local_df(
        spark, [("d", "", "team@example.invalid")], alerts.SETTINGS_SCHEMA
    )
    tables = [
        table(spark, [(None,)], "sparse int"),
        table(spark, [(1,)], "x int", name="clean"),
    ]
    backlog = RequestBacklog(output)
    backlog.check(
        raw_df.where("request_id = 0"), tables, lambda prompt, **_: "Look upstream."
    )
    for _ in range(2):
        backlog.serve(raw_df, tables, settings_df)

    responses = backlog.responses.read().orderBy("request_id").collect()
    assert [row.alert_channels for row in responses] == [
        {"audit": True, "email": True}
    ] * 4 + [{}]
    assert (
        responses[0].explanation == "Look upstream."
        and "sparse is missing" in responses[1].explanation
    )
    assert collect_sorted_tuples(
        backlog.written().where("channel = 'audit'"), "request_id", "target"
    ) == [
        (n, f"{project}.d.dq_audit_log")
        for n, (project, _) in enumerate(requested_tables[:4])
    ]
    assert (
        backlog.outbox.read().count() == 4 and backlog.audit_log.read("p").count() == 2
    )
