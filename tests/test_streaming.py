"""Tests that streaming results are unaffected by micro-batch boundaries or batch redelivery."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from tablewatch import queries
from tablewatch.frames import create_local_df
from tablewatch.operators import profile
from tablewatch.plans import housekeeping
from tablewatch.queries import statements, streams
from tablewatch.sources.replay import ordered_batches
from tablewatch.streaming.aggregates import DailyRowCounts, NullRateWindows
from tablewatch.streaming.deliveries import DeliveryMonitor, OutlierMonitor
from tablewatch.streaming.job import StreamJob, read_file_stream
from tablewatch.streaming.records import (
    RequestResponder,
    SchemaChangeMonitor,
    VolumeAlerts,
)
from tests.support import (
    LOADS_SCHEMA,
    assert_same_rows,
    at,
    connect,
    day,
    profiles,
    saved,
    collect_sorted_tuples,
)

STREAM_QUERIES = {
    name: query
    for name, query in queries.discover_queries().items()
    if query.__module__ == streams.__name__
}


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_restart_before_commit_does_not_lose_or_duplicate_rows(
    spark, odd_warehouse, monkeypatch, name
):
    original_drain = StreamJob.drain

    def drain_with_restart(job, stream):
        """Drain the stream, delete the last commit file and restart so that Spark redelivers that batch."""
        original_drain(job, stream)
        commits_dir = Path(
            job.output.path.removeprefix("file:"),
            "progress",
            type(job).__name__,
            "commits",
        )
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)
        original_drain(job, stream)

    monkeypatch.setattr(StreamJob, "drain", drain_with_restart)
    monkeypatch.setattr(
        streams,
        "ordered_batches",
        lambda df, position: ordered_batches(df, position, 2),
    )
    expected = connect(odd_warehouse).sql(statements.load(name)).to_arrow_table()
    assert_same_rows(STREAM_QUERIES[name](spark, odd_warehouse).toArrow(), expected)


def make_batch_df(spark, *rows):
    return create_local_df(spark, rows, "x int, loaded_at timestamp")


def test_window_finding_is_retracted_when_later_rows_lower_null_rate(spark, output):
    job = NullRateWindows(output, "loaded_at", ["x"])
    assert (
        collect_sorted_tuples(
            job.replay([make_batch_df(spark, (None, at(hours=1)))]), "severity"
        )
        == [("critical",)] * 4
    )
    findings_df = job.replay([make_batch_df(spark, *[(1, at(hours=7))] * 20)])
    assert collect_sorted_tuples(
        findings_df, "window_start", "window_end", "row_count"
    ) == [(at(hours=-18), at(hours=6), 1)]


def test_far_future_timestamp_does_not_drop_subsequent_rows(spark, output):
    job = NullRateWindows(output, "loaded_at", ["x"])
    findings_df = job.replay(
        [
            make_batch_df(spark, (1, at(365))),
            make_batch_df(spark, *[(None, at(1))] * 50),
        ]
    )
    assert (
        collect_sorted_tuples(findings_df, "null_count", "severity")
        == [(50, "critical")] * 4
    )


def test_delivery_split_across_out_of_order_batches_is_audited_correctly(spark, output):
    first_df = make_batch_df(spark, (None, at(0)), (1, at(1)), (None, at(2)))
    job = DeliveryMonitor(output, ("d", "t"), "loaded_at")
    results_df = job.replay(
        [
            first_df,
            make_batch_df(spark, *[(1, at(0))] * 20, (None, at(1)), (None, at(2))),
        ]
    )
    assert collect_sorted_tuples(
        results_df, "load_dt", "row_count", "audit_records"
    ) == [(day(0), 21, 0), (day(1), 2, 1), (day(2), 2, 1)]
    (audit_record,) = (
        job.audit_log.read().where("run_id = 'qc_20250303_063000'").collect()
    )
    assert (
        "50.0%" in audit_record.anomaly_details
        and "50.0%" in audit_record.llm_explanation
    )


def test_delivery_spanning_multiple_batches_is_profiled_once(spark, output):
    job = DeliveryMonitor(output, ("d", "t"), "loaded_at")
    with mock.patch.object(
        profile, "rule_inputs", wraps=profile.rule_inputs
    ) as profile_spy:
        for hour in range(26):
            job.take(make_batch_df(spark, (None, at(hours=hour))), hour)
        assert profile_spy.call_count == 1 and collect_sorted_tuples(
            job.results(), "load_dt", "row_count"
        ) == [(day(0), 24)]
        for _ in range(2):
            job.settle()
    assert profile_spy.call_count == 2 and collect_sorted_tuples(
        job.results(), "row_count"
    ) == [(2,), (24,)]
    assert housekeeping.audit_history(output, "d").count() == 2


def test_delivery_backlog_is_profiled_in_single_pass(spark, output):
    job = DeliveryMonitor(output, ("d", "t"), "loaded_at")
    with mock.patch.object(
        profile, "rule_inputs", wraps=profile.rule_inputs
    ) as profile_spy:
        results_df = job.replay(
            [make_batch_df(spark, (None, at(0)), (1, at(1)), (None, at(2)))]
        )
    assert profile_spy.call_count == 1
    assert collect_sorted_tuples(results_df, "load_dt", "audit_records") == [
        (day(0), 1),
        (day(1), 0),
        (day(2), 1),
    ]


def test_request_batch_reads_profiles_only_for_request_dates(spark, output):
    body = '{"project_id": "p", "dataset": "d", "table": "t"}'

    def make_requests_df(*offsets):
        rows = [(offset, at(offset, hours=1), body) for offset in offsets]
        return create_local_df(
            spark, rows, "request_id bigint, received_at timestamp, body string"
        )

    rows = [
        saved(1, at(0)),
        saved(2, at(5, hours=2)),
        saved(3, at(9)),
        saved(4, at(2), name="other"),
    ]
    RequestResponder(output, profiles(spark, rows)).replay([make_requests_df(-1)])
    resumed_job = RequestResponder(output, profiles(spark, []))
    responses_df = resumed_job.replay(
        [make_requests_df(3, 5), make_requests_df(6, 400)]
    )
    assert collect_sorted_tuples(responses_df, "request_id", "profile_id") == [
        (-1, None),
        (3, 1),
        (5, 1),
        (6, 2),
        (400, 3),
    ]
    assert collect_sorted_tuples(resumed_job.rates.read([day(3)]), "profile_id") == [
        (1,),
        (4,),
    ]


def test_day_is_evaluated_once_at_cutoff_and_late_loads_are_stored_separately(
    spark, output
):
    def make_loads_df(*rows):
        return create_local_df(
            spark, [(load_id, "d", *rest) for load_id, *rest in rows], LOADS_SCHEMA
        )

    cutoff = at(4, hours=6, minutes=30)
    job = VolumeAlerts(output, first_day=day(0))
    history = [(n, "t", day(n), 100, at(n + 1)) for n in range(3)]
    assert job.replay(
        [make_loads_df(*history, (7, "other", None, 1, at(4, hours=6, minutes=29)))]
    ).isEmpty()
    late_load = (8, "t", day(3), 100, cutoff)
    alerts_df = job.replay(
        [make_loads_df(late_load, late_load), make_loads_df(late_load)]
    )
    assert collect_sorted_tuples(
        alerts_df, "table_name", "dt", "row_count", "severity"
    ) == [("t", day(3), 0, "critical")]
    assert collect_sorted_tuples(job.late_loads.read(), "load_id") == [(8,)]


def test_replayed_batch_is_compared_with_original_baseline_schemas(spark, output):
    job = SchemaChangeMonitor(output)
    first_df = profiles(spark, [saved(1, at(5), "a")]).drop("row_count", "column_stats")
    second_df = profiles(spark, [saved(2, at(1), "z"), saved(3, at(6), "ab")]).drop(
        "row_count", "column_stats"
    )
    for batch_id, batch_df in ((0, first_df), (1, second_df), (1, second_df)):
        job.compare(batch_df, batch_id)
    assert collect_sorted_tuples(
        job.results(), "profile_id", "baseline_id", "column_name"
    ) == [(3, 1, "b")]


def test_detects_outliers_when_fences_exceed_broadcast_threshold(
    spark, output, nothing_is_small
):
    baseline_df = spark.range(60).selectExpr(
        "id", "IF(id < 40, 1, id) AS product", "DOUBLE(id % 4 + (id DIV 40) * 50) AS x"
    )
    job = OutlierMonitor(output, baseline_df.schema, "id", "product", "x")
    job.learn(baseline_df)
    rows = [(1, 1, 9.0), (2, 45, 9.0), (None, None, 999.0)]
    outliers_df = job.replay(
        [create_local_df(spark, rows, "id bigint, product bigint, x double")] * 2
    )
    assert collect_sorted_tuples(outliers_df, "id", "own_fences") == [
        (None, False),
        (1, True),
    ]


def test_positive_and_negative_zero_findings_are_deduplicated(spark, output):
    schema = "id int, product int, x double"
    df = create_local_df(spark, [(1, 1, 0.0), (1, 1, -0.0)], schema)
    job = OutlierMonitor(output, df.schema, "id", "product", "x")
    job.learn(create_local_df(spark, [(0, 1, 5.0)], schema))
    assert job.replay([df]).count() == 1


def test_running_query_processes_new_files(spark, output):
    df = make_batch_df(spark, (1, at(2))).withColumn("created_at", lit(at()))
    landing_dir = output / "landing"
    job = DailyRowCounts(output, "created_at", "loaded_at")
    df.write.parquet(landing_dir.path)
    query = job.follow(
        read_file_stream(landing_dir, df.schema), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        df.write.mode("append").parquet(landing_dir.path)
        query.processAllAvailable()
        assert (
            query.lastProgress["stateOperators"][0]["numShufflePartitions"]
            == job.state_partitions
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        query.stop()
    assert collect_sorted_tuples(job.results()) == [(day(0), 2, 2, at(2))]
