"""Tests for table readers and result stores."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewatch.frames import create_local_df
from tablewatch.sources import files, replay
from tablewatch.sources.folders import CHECKPOINT_SETTING, shared_folder
from tablewatch.sources.stores import AppendLog, DayArchive, SnapshotTable
from tablewatch.sources.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    UnknownTableError,
    run_sql,
)
from tests.odd_rows import DATASETS, TEXTS
from tests.support import NAN, at, day, collect_dicts, plan, collect_sorted_tuples


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_file_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [*TEXTS, None, "\r", "\n", "\0", "﻿", "#", "\\", " padded ", "z" * 40_000]
    numbers = [NAN, -0.0, None, float("inf"), 0.1 + 0.2]
    rows = [
        (n, text, numbers[n % 5], at(8, microseconds=n), Decimal("0.50"))
        for n, text in enumerate(texts)
    ]
    source_df = create_local_df(
        spark, rows, "n int, `a.text` string, x double, t timestamp, d decimal(9,2)"
    )
    files.export(source_df, str(tmp_path / "copy"), file_format)
    reloaded_df = files.scan(
        spark, str(tmp_path / "copy"), file_format, source_df.schema
    )
    assert repr(collect_sorted_tuples(reloaded_df)) == repr(
        collect_sorted_tuples(source_df)
    )


@pytest.mark.parametrize(
    "file_format, text",
    [("csv", "n\n1\nseven\n"), ("csv", "m\n1\n"), ("json", '{"n": 1}\n{"n"\n')],
)
def test_scan_raises_on_malformed_record_or_missing_schema(
    spark, tmp_path, file_format, text
):
    # The malformed files are synthetic test data.
    (tmp_path / "part").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.scan(spark, str(tmp_path), file_format, "n int").collect()
    with pytest.raises(ValueError, match="declared schema"):
        files.scan(spark, str(tmp_path), file_format)


def test_catalog_tables(spark):
    spark.range(3).write.saveAsTable("default.numbers")
    assert (
        CatalogWarehouse(spark, "spark_catalog")
        .table("default", "numbers")
        .rows.count()
        == 3
    )
    with pytest.raises(UnknownTableError):
        CatalogWarehouse(spark).table("default", "numbers`; --")
    with pytest.raises(AnalysisException):
        files.scan(spark, "default.absent")
    with pytest.raises(ValueError, match="not the declared one"):
        files.scan(spark, "default.numbers", schema="id string")


def test_field_modes_are_derived_from_stored_schema(spark, tmp_path):
    schema = pa.schema(
        [
            pa.field("id", pa.int64(), False),
            ("name", pa.string()),
            ("tags", pa.list_(pa.string())),
        ]
    )
    pq.write_table(schema.empty_table(), tmp_path / "t.parquet")
    warehouse = FolderWarehouse(spark, str(tmp_path), {"t": "d"})
    table = warehouse.table("d", "t")
    assert [table.field_mode(field) for field in table.rows.schema] == [
        "REQUIRED",
        "NULLABLE",
        "REPEATED",
    ]
    with pytest.raises(UnknownTableError):
        warehouse.table("other", "t")


def test_sql_parameters_prevent_injection(spark):
    people_df = create_local_df(spark, [("ann",), ("x' OR '1' = '1",)], "name string")
    statement = "SELECT count(*) FROM IDENTIFIER(:people) WHERE name = :name"
    assert collect_sorted_tuples(
        run_sql(spark, statement, {"name": "x' OR '1' = '1"}, {"people": people_df})
    ) == [(1,)]
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]


def test_checkpoint_dir_uses_session_config(spark, tmp_path, monkeypatch):
    original_dir = shared_folder(spark).path
    monkeypatch.setattr(spark.conf, "get", lambda name, default: str(tmp_path))
    try:
        assert shared_folder(spark).path.startswith(f"file:{tmp_path}/")
        assert shared_folder(spark) == shared_folder(spark)
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)


@pytest.mark.parametrize("append", [AppendLog.append_new, AppendLog.append_batch])
def test_append_log_deduplicates_by_key_for_any_dataset_name(spark, output, append):
    schema = "dataset string, id int"
    log = AppendLog(output, schema, ["dataset", "id"], folder_per="dataset")
    df = create_local_df(
        spark, [(name, key) for name in DATASETS for key in (1, None)], schema
    )
    assert log.read().isEmpty() and log.read("007").isEmpty()
    for batch_df in (df.limit(3), df, df):
        append(log, batch_df)
    assert collect_sorted_tuples(log.read()) == collect_sorted_tuples(df)
    assert all(
        collect_sorted_tuples(log.read(name)) == [(name, None), (name, 1)]
        for name in DATASETS
    )


@pytest.mark.parametrize("number_type, converted", [("bigint", False), ("int", True)])
def test_append_converts_arrays_only_when_types_differ(
    spark, output, monkeypatch, number_type, converted
):
    schema_template = "id bigint, entries array<struct<name string, size {}>>"
    arrays = [None, [], [None], [{"name": None, "size": 1}, {"name": "", "size": None}]]
    df = create_local_df(
        spark,
        [(key, entries) for key in (1, 1, None) for entries in arrays],
        schema_template.format(number_type),
    )
    df.write.parquet((output / "source").path)
    log = AppendLog(output / "log", schema_template.format("bigint"), ["id"])
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    log.append(spark.read.parquet((output / "source").path))
    assert ["transform(" in query_plan for query_plan in plans] == [converted]
    assert sorted(map(repr, collect_dicts(log.read()))) == sorted(
        map(repr, collect_dicts(df))
    )
    assert spark.read.parquet(log.folder.path).schema == log.schema


def test_append_does_not_commit_files_staged_by_killed_job(spark, output):
    log = AppendLog(output, "id bigint", ["id"])
    spark.range(3).write.parquet(
        (output / "_temporary/0/task_202503010000_0001_m_000000").path
    )
    log.append_new(spark.range(3))
    assert collect_sorted_tuples(log.read()) == [(0,), (1,), (2,)]


def test_failed_write_preserves_previous_snapshot(spark, output):
    table = SnapshotTable(output, "id bigint")
    table.put(spark.range(3))
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.put(failing_df)
    previous_df = table.read()
    table.put(spark.range(5))
    assert (previous_df.count(), table.read().count(), len(table.superseded())) == (
        3,
        5,
        2,
    )


def test_merge_rewrites_only_affected_partitions(spark, output):
    schema = "key string, part int, version int"
    table = SnapshotTable(output, schema)

    def merge(*rows):
        def resolve_versions(versions_df):
            return versions_df.groupBy("key").agg(
                F.min("part").alias("part"), F.max("version").alias("version")
            )

        table.merge(
            create_local_df(spark, rows, schema), col("part"), resolve_versions, ["key"]
        )

    merge(("idle", 1, 1), ("updated", 2, 1), ("moved", 9, 1))
    unaffected_files = table.read(["1"]).inputFiles()
    merge(("updated", 3, 2), ("new", 3, 1), ("moved", 3, 0))
    assert collect_sorted_tuples(table.read()) == [
        ("idle", 1, 1),
        ("moved", 3, 1),
        ("new", 3, 1),
        ("updated", 2, 2),
    ]
    assert (
        table.parts == ["1", "2", "3"]
        and table.read(["1"]).inputFiles() == unaffected_files
    )


def test_two_writers_cannot_publish_the_same_version(output):
    output.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        output.publish_text("1.json", "second")
    assert Path(output.path, "1.json").read_text() == "first"


def test_day_archive_overwrites_batch_and_reads_only_requested_weeks(spark, output):
    archive = DayArchive(output, "dt date", "dt")

    def add_batch(name, *offsets):
        return archive.add(
            name,
            create_local_df(spark, [(day(offset),) for offset in offsets], "dt date"),
        )

    assert add_batch("a_1", 0, 1, 30) == [day(0), day(1), day(30)]
    assert (add_batch("b", 0, 60), add_batch("a_1", 0), add_batch("empty")) == (
        [day(0), day(60)],
        [day(0)],
        [],
    )
    assert (
        collect_sorted_tuples(archive.read([day(0), day(1), day(30)]))
        == [(day(0),)] * 2
    )
    assert len(archive.read([day(60)]).inputFiles()) == 1


def test_batches_are_ordered_and_contain_each_row_once(spark):
    df = spark.range(100).selectExpr("nullif(id DIV 10, 5) AS position")
    batches = [
        [row["position"] for row in collect_dicts(batch_df)]
        for batch_df in replay.ordered_batches(df, col("position"))
    ]
    assert len(batches) == 3 and sum(map(len, batches)) == 100
    non_null = [[value for value in batch if value is not None] for batch in batches]
    assert max(non_null[0]) < min(non_null[1]) and max(non_null[1]) < min(non_null[2])
