"""End-to-end tests for the monitor, including failures and restarts."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tablewatch import cli
from tablewatch.frames import create_local_df
from tablewatch.limits import Limits
from tablewatch.operators import alerts, detect, history
from tablewatch.plans import outputs
from tablewatch.plans.monitor import IncompleteRunError, Monitor, Run, quality_gate
from tablewatch.sources.warehouse import FolderWarehouse, Table, UnknownTableError
from tests.support import at, profiles, saved, collect_sorted_tuples

CLEAN = ("d", "clean")
SPARSE = ("d", "sparse")
FLAKY = ("d", "flaky")


class MemoryWarehouse:
    """In-memory warehouse whose ``flaky`` table fails to open a configurable number of times."""

    def __init__(self, spark):
        self.spark = spark
        self.opened = Counter()
        self.failures = 0
        sparse_df = spark.range(10).selectExpr("id", "IF(id < 5, NULL, 'x') AS note")
        self.tables = {
            "clean": spark.range(10),
            "sparse": sparse_df,
            "flaky": sparse_df,
        }

    def table(self, dataset, name):
        self.opened[name] += 1
        if name not in self.tables:
            raise UnknownTableError(name)
        if name == "flaky" and self.opened[name] <= self.failures:
            raise OSError("storage is unavailable")
        return Table(dataset, name, self.tables[name])


@pytest.fixture
def monitor(spark, output):
    # Dummy webhook URL for testing.
    settings_df = create_local_df(
        spark, [("d", "https://chat.example.invalid/room", "")], alerts.SETTINGS_SCHEMA
    )
    return Monitor(MemoryWarehouse(spark), output, settings_df, retry_delay_seconds=0)


def written(monitor, *table_keys):
    return collect_sorted_tuples(
        Run(monitor, table_keys, at()).written(), "table_name", "channel"
    )


def test_response_includes_nested_anomalies_and_alert_channels(monitor):
    response = monitor.check_table(*SPARSE, at()).first()
    assert (response.full_name, response.run_id, response.anomalies_found) == (
        "d.sparse",
        "qc_20250301_000000",
        1,
    )
    assert [
        (anomaly.column_name, anomaly.severity) for anomaly in response.anomalies
    ] == [("note", "critical")]
    assert response.alert_channels == {"audit": True, "chat": True}
    assert (monitor.output / "dq_audit_log" / "dataset_key=d").exists()


def test_clean_table_writes_no_alert_or_audit_record(monitor):
    response = monitor.check_table(*CLEAN, at()).first()
    assert (response.anomalies, response.alert_channels) == ([], {})
    assert written(monitor, CLEAN) == []


def test_invalid_requests_are_rejected_before_any_write(monitor):
    with pytest.raises(ValueError):
        monitor.check_table(*SPARSE, at(), lookback_days=91)
    with pytest.raises(UnknownTableError):
        monitor.check_table("d", "absent", at())
    assert not monitor.output.exists()


def test_previous_run_is_used_as_schema_baseline(monitor, spark):
    monitor.check_table(*CLEAN, at(-1))
    monitor.warehouse.tables["clean"] = spark.range(10).toDF("renamed")
    response = (
        replace(monitor, model=lambda prompt, **_: "Look upstream.")
        .check_table(*CLEAN, at())
        .first()
    )
    assert [
        (anomaly.column_name, anomaly.severity) for anomaly in response.anomalies
    ] == [
        ("renamed", "medium"),
        ("id", "critical"),
    ]
    assert response.explanation == "Look upstream."


def test_detects_columns_added_or_dropped_in_newer_files(monitor, spark, tmp_path):
    file_monitor = replace(
        monitor, warehouse=FolderWarehouse(spark, str(tmp_path), {"t": "d"})
    )

    def write_and_detect_changes(day, *columns):
        spark.range(5).selectExpr(*columns).write.parquet(
            str(tmp_path / "t.parquet" / f"load={9 - day}")
        )
        anomalies = file_monitor.check_table("d", "t", at(day)).first().anomalies
        return [
            (anomaly.column_name, anomaly.severity)
            for anomaly in anomalies
            if anomaly.anomaly_type == "schema_change"
        ]

    assert write_and_detect_changes(0, "id", "'x' AS old") == []
    assert write_and_detect_changes(1, "id", "'x' AS old", "'y' AS new") == [
        ("new", "medium")
    ]
    assert write_and_detect_changes(2, "id", "'y' AS new") == [("old", "critical")]


@pytest.mark.parametrize("done", [[], ["queue_alerts"], ["write_audit_records"]])
def test_restart_completes_run_without_reprofiling(monitor, done):
    interrupted_run = Run(monitor, [CLEAN, SPARSE], at())
    for step in ["record_reports", *done]:
        getattr(interrupted_run, step)()
    summaries_df = monitor.check_tables([CLEAN, SPARSE, SPARSE], at())
    assert collect_sorted_tuples(
        summaries_df, "table_name", "anomaly_count", "audited"
    ) == [("clean", 0, False), ("sparse", 1, True)]
    assert written(monitor, CLEAN, SPARSE) == [("sparse", "audit"), ("sparse", "chat")]
    assert monitor.warehouse.opened == {"clean": 1, "sparse": 1}


def test_failed_table_is_retried_twice(monitor):
    monitor.warehouse.failures = 2
    assert monitor.check_tables([FLAKY, CLEAN], at()).count() == 2


def test_persistent_failure_does_not_block_other_tables(monitor):
    monitor.warehouse.failures = 3
    with pytest.raises(IncompleteRunError, match="d.flaky") as exc_info:
        monitor.check_tables([FLAKY, SPARSE], at())
    assert (
        list(exc_info.value.failures) == [FLAKY]
        and monitor.warehouse.opened["flaky"] == 3
    )
    assert written(monitor, FLAKY, SPARSE) == [("sparse", "audit"), ("sparse", "chat")]
    monitor.check_tables([FLAKY, SPARSE], at())
    assert len(written(monitor, FLAKY, SPARSE)) == 4


def test_healthy_tables_complete_before_any_retry(monitor, spark, monkeypatch):
    monitor.warehouse.tables["unreadable"] = spark.range(3).selectExpr(
        "1 / (id - 1) AS quotient"
    )
    monitor.warehouse.failures = 1
    table_keys = [FLAKY, CLEAN, ("d", "unreadable"), SPARSE]
    summary_snapshots = []
    run = Run(monitor, table_keys, at())
    fake_time = SimpleNamespace(
        sleep=lambda _: summary_snapshots.append(
            collect_sorted_tuples(run.summaries.read(), "table_name", "attempts")
        )
    )
    monkeypatch.setattr("tablewatch.plans.monitor.time", fake_time)
    with pytest.raises(IncompleteRunError, match="check d.unreadable$"):
        monitor.check_tables(table_keys, at())
    assert summary_snapshots == [
        [("clean", 1), ("sparse", 1)],
        [("clean", 1), ("flaky", 2), ("sparse", 1)],
    ]
    assert monitor.warehouse.opened == {
        "flaky": 2,
        "clean": 1,
        "sparse": 1,
        "unreadable": 3,
    }


def test_persistent_failure_is_recorded_and_emailed_once_without_blocking_later_findings(
    monitor, spark
):
    # Dummy email address for testing.
    settings_df = create_local_df(
        spark, [("d", None, "team@example.invalid")], alerts.SETTINGS_SCHEMA
    )
    monitor = replace(monitor, alert_settings=settings_df, retries=1)
    monitor.warehouse.failures, run = 4, Run(monitor, [FLAKY], at())
    for _ in range(2):
        with pytest.raises(IncompleteRunError):
            monitor.check_tables([FLAKY], at())
    assert collect_sorted_tuples(run.failures.read(), "attempts", "error_text") == [
        (2, "OSError: storage is unavailable")
    ]
    (email,) = outputs.alert_outbox(monitor.output).read().collect()
    assert all(
        part in email.payload
        for part in ("d.flaky", "qc_20250301_000000", "storage is unavailable")
    )
    assert run.reports.read().isEmpty() and run.audit_log.read().isEmpty()
    monitor.check_tables([FLAKY], at())
    assert [channel for _, channel in written(monitor, FLAKY)] == [
        "audit",
        "email",
        "failure_email",
    ]


def test_history_jobs_read_profiles_stored_by_monitor_runs(monitor, spark):
    store = outputs.profile_store(monitor.output)
    store.append(profiles(spark, [saved(40, at(), ["id", "dropped"], name="clean")]))
    for _ in range(2):
        assert collect_sorted_tuples(
            monitor.check_tables([CLEAN], at()), "critical_count"
        ) == [(1,)]
    monitor.warehouse.tables["clean"] = spark.range(100, 103).selectExpr(
        "id", "'x' AS added"
    )
    monitor.check_tables([CLEAN], at(1))
    profiles_df = store.read()
    assert collect_sorted_tuples(
        profiles_df, "profile_id", "column_stats.cardinality"
    ) == [(40, []), (41, [10]), (42, [3, 1])]
    assert collect_sorted_tuples(
        Run(monitor, [CLEAN], at(1)).reports.read(), "profile_id"
    ) == [(42,)]
    assert collect_sorted_tuples(
        history.schema_changes(profiles_df), "profile_id", "column_name"
    ) == [(41, "dropped"), (42, "added")]
    assert collect_sorted_tuples(
        history.profile_drift(profiles_df),
        "profile_id",
        "column_name",
        "new_top_values",
    ) == [(42, "id", 3)]


def test_configured_lookback_applies_unless_overridden(monitor, spark):
    rows = [(at(-days),) for days in (20, 21, 22)]
    monitor.warehouse.tables["clean"] = create_local_df(
        spark, rows, "created_at timestamp"
    )
    long_lookback_monitor = replace(
        monitor, checks=detect.Checks(Limits(lookback_days=30))
    )
    assert long_lookback_monitor.check_table(*CLEAN, at()).first().critical_count == 1
    assert (
        long_lookback_monitor.check_table(*CLEAN, at(seconds=1), lookback_days=7)
        .first()
        .critical_count
        == 0
    )


def test_write_failure_raises_incomplete_run_error(monitor):
    Path(monitor.output.path).mkdir()
    Path(monitor.output.path, "dq_audit_log").touch()
    with pytest.raises(IncompleteRunError):
        monitor.check_tables([SPARSE], at())
    assert Run(monitor, [SPARSE], at()).summaries.read().isEmpty()


def test_quality_gate_raises_unless_all_tables_are_checked(monitor):
    assert collect_sorted_tuples(quality_gate(monitor.warehouse, [CLEAN], at())) == [
        (1, 0, "", "passed")
    ]
    with pytest.raises(UnknownTableError):
        quality_gate(monitor.warehouse, [CLEAN, ("d", "absent")], at())


def test_command_line(spark, data_root, tmp_path, capsys):
    def run_cli(*args):
        exit_code = cli.main([str(arg) for arg in args], spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    source_args = ["--data-dir", data_root / "sf0.001"]
    check_args = [
        *source_args,
        "--at",
        "2025-04-01T06:30",
        "--output",
        tmp_path / "out",
        "--retry-delay",
        0,
    ]

    exit_code, lines = run_cli(
        "daily",
        "ecommerce.shop_orders",
        "marketing.ad_campaigns",
        *check_args,
        "--method",
        "approximate",
    )
    assert (exit_code, len(lines), lines[-1]["failing_tables"]) == (
        cli.GATE_FAILED_EXIT_CODE,
        3,
        "shop_orders",
    )
    assert run_cli("daily", "marketing.ad_campaigns", *check_args)[0] == 0
    assert run_cli("daily", "marketing.absent", *check_args) == (
        cli.NO_RESULT_EXIT_CODE,
        [],
    )

    exit_code, (response,) = run_cli(
        "check", "ecommerce.shop_products", *check_args, "--method", "sampled"
    )
    assert (exit_code, response["alert_channels"]) == (0, {"audit": True})
    run_cli("compact", "--output", tmp_path / "out")
    _, (entry,) = run_cli(
        "history", "ecommerce.shop_products", "--output", tmp_path / "out"
    )
    assert entry["llm_explanation"] == response["explanation"]

    _, (profile,) = run_cli("profile", "marketing.ad_campaigns", *source_args)
    assert len(profile["column_stats"]) == 8
    run_cli("query", "row_count", *source_args, "--result", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4
    run_cli(
        "query",
        "outbox_delivery_status",
        *source_args,
        "--result",
        tmp_path / "status",
        "--output",
        tmp_path / "kept",
    )
    assert list(tmp_path.glob("kept/*/undelivered_alerts"))
