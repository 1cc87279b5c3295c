"""Append-only and snapshot output tables. Both are single-writer Parquet folders that support idempotent retries."""

import json
import secrets
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    left,
    lit,
    trunc,
    url_encode,
)
from pyspark.sql.types import StructType

from tablewatch.frames import (
    checkpoint_with,
    run_concurrently,
    join_null_safe,
    join_lookup,
    create_empty_df,
)
from tablewatch.functions.clock import is_in_days, week_start
from tablewatch.functions.values import column
from tablewatch.sources.folders import Folder


class AppendLog:
    """An append-only table that deduplicates incoming rows against stored keys.

    With ``folder_per="dataset"``, rows are partitioned into ``dataset_key=...`` folders. The partition value is an
    encoded, truncated copy of the column, because Spark would read an empty partition value back as null.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        key: Sequence[str],
        folder_per: str | None = None,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.folder_per = folder_per

    def section(self, name: str) -> "AppendLog":
        """Return a log for one subfolder, such as a day, that can be used without listing the others.

        Do not mix sectioned and unsectioned writes in the same log.
        """
        return AppendLog(
            self.folder / f"section={name}", self.schema, self.key, self.folder_per
        )

    def read(self, partition_value: str | None = None) -> DataFrame:
        """Read all rows, or only those whose ``folder_per`` column equals ``partition_value``."""
        spark = self.folder.spark
        partition_column = self.folder_per
        if not self.folder.exists():
            return create_empty_df(spark, self.schema)
        read_schema = (
            StructType(list(self.schema)).add(f"{partition_column}_key", "string")
            if partition_column
            else self.schema
        )
        df = spark.read.schema(read_schema).parquet(self.folder.path)
        if partition_value is not None:
            df = df.where(col(partition_column) == partition_value)
        if partition_value:
            df = df.where(
                col(f"{partition_column}_key") == _folder_name(lit(partition_value))
            )
        return df.select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows without deduplication. Write errors propagate to the caller."""
        rows = rows.select(*self.schema.names)
        # DataFrame.to rebuilds every struct in every array, even when the schema already matches.
        if rows.schema != self.schema:
            rows = rows.to(self.schema)
        if partition_column := self.folder_per:
            keyed_df = rows.withColumn(
                f"{partition_column}_key", _folder_name(col(partition_column))
            )
            writer = keyed_df.hint(
                "rebalance", f"{partition_column}_key"
            ).write.partitionBy(f"{partition_column}_key")
        else:
            writer = rows.write
        # Hadoop stages every job under the same attempt ID and commits all files there, including those left by a
        # killed job. A unique attempt ID ensures that this job commits only its own files.
        writer.option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
        writer.mode("append").parquet(self.folder.path)

    def unseen(self, rows: DataFrame, scan_filter: Column | None = None) -> DataFrame:
        """Return the rows whose key is not stored yet.

        ``scan_filter`` prunes the scan of the log. It must match every stored row that shares a key with ``rows``.
        """
        return self._except(
            rows, self.read() if scan_filter is None else self.read().where(scan_filter)
        )

    def append_new(self, rows: DataFrame, scan_filter: Column | None = None) -> None:
        """Append the rows whose key is not stored yet. A retry completes a partial write."""
        self.append(self.unseen(rows, scan_filter))

    def append_batch(self, rows: DataFrame, section: str | None = None) -> None:
        """Append like ``append_new``, optimized for typically small batches with numeric or string key columns.

        Files outside the batch's key range are skipped. The rest are scanned for matching keys without a shuffle.
        If ``section`` is given, rows are written to that section but still deduplicated against all sections.
        """
        if self.folder.exists():
            range_exprs = {name: array(F.min(name), F.max(name)) for name in self.key}
            batch, key_ranges = checkpoint_with(rows, **range_exprs)
            existing_df = self.read()
            for name, (low, high) in key_ranges.items():
                existing_df = existing_df.where(
                    col(name).between(low, high) | col(name).isNull()
                )
            if batch.is_small:
                existing_df = join_lookup(
                    existing_df, batch.select(*self.key), self.key, "left_semi"
                )
            rows = self._except(batch.rows, existing_df)
        (self.section(section) if section else self).append(rows)

    def _except(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        return join_null_safe(
            rows, existing_df.select(*self.key).distinct(), self.key, "left_anti"
        )


@dataclass(frozen=True)
class JsonStateStore:
    """A small JSON value persisted between job runs. Each write atomically creates a new versioned file."""

    folder: Folder

    def read(self, default: Any = None) -> Any:
        latest_version = self._newest()
        return (
            json.loads(self.folder.read_text(f"{latest_version:012d}.json"))
            if latest_version
            else default
        )

    def write(self, value: Any) -> None:
        self.folder.publish_text(f"{self._newest() + 1:012d}.json", json.dumps(value))

    def _newest(self) -> int:
        return max(
            (int(name[:12]) for name in self.folder.names() if name.endswith(".json")),
            default=0,
        )


class SnapshotTable:
    """A table whose partitions, such as months or buckets, are overwritten atomically.

    Data is always written to a new folder. It becomes visible once a versioned manifest mapping each partition to its
    folder is committed, so an interrupted job leaves the previous snapshot readable. Nothing is ever deleted;
    ``superseded`` lists the folders that a retention policy may clean up.

    ``rebalance`` adds a shuffle to write fewer, larger files. Disable it if each task has many rows for few partitions.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, rebalance: bool = True
    ):
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.rebalance = rebalance

    @property
    def parts(self) -> list[str]:
        """The sorted partition names in the current snapshot."""
        return sorted(_current_state(self.folder)["parts"])

    @property
    def label(self) -> str | None:
        """The label committed with the current snapshot, such as the ID of the batch that it includes."""
        return _current_state(self.folder)["label"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all or the given partitions of the current snapshot. Later commits do not affect the result."""
        partition_paths = _current_state(self.folder)["parts"]
        names = (
            partition_paths.keys()
            if partitions is None
            else partition_paths.keys() & set(partitions)
        )
        paths = [(self.folder / partition_paths[name]).path for name in sorted(names)]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def put(
        self,
        rows: DataFrame,
        partition: str = "all",
        label: str | None = None,
        cleared: Iterable[str] = (),
    ) -> None:
        """Overwrite one partition with ``rows`` and drop the ``cleared`` partitions in the same commit."""
        data_dir = self._new_place()
        rows.to(self.schema).write.parquet((self.folder / data_dir).path)
        self._commit({partition: data_dir}, cleared, label)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Column,
        cleared: Iterable[str] = (),
        label: str | None = None,
    ) -> None:
        """Overwrite every partition present in ``rows`` and drop any ``cleared`` partitions that receive no rows.

        ``partition_by`` must produce a bounded number of non-empty values, such as dates or bucket numbers.
        """
        data_dir = self._new_place()
        keyed_df = rows.to(self.schema).withColumn("_part", partition_by.cast("string"))
        if self.rebalance:
            keyed_df = keyed_df.hint("rebalance", "_part")
        keyed_df.write.partitionBy("_part").parquet((self.folder / data_dir).path)
        folders = [
            name
            for name in (self.folder / data_dir).names()
            if name.startswith("_part=")
        ]
        self._commit(
            {
                unquote(name.removeprefix("_part=")): f"{data_dir}/{name}"
                for name in folders
            },
            cleared,
            label,
        )

    def replace_days(
        self, rows: DataFrame, day_expr: Column, days: Collection[date]
    ) -> None:
        """Overwrite all data for ``days`` with ``rows``. Intended for low-volume tables partitioned by month."""
        months = {day.replace(day=1).isoformat() for day in days}
        unchanged_df = self.read(months).where(~is_in_days(day_expr, days))
        self.replace(
            unchanged_df.unionByName(rows.to(self.schema)),
            trunc(day_expr, "month"),
            months,
        )

    def merge(
        self,
        updates_df: DataFrame,
        partition_by: Column,
        deduplicate: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
        label: str | None = None,
    ) -> None:
        """Upsert rows, rewriting only the partitions that contain or receive one of their keys.

        ``deduplicate`` reduces rows to one per key, and must keep each key in a partition that one of its rows was in.
        Pass ``key`` if rows with the same key can fall into different partitions; the key columns of the remaining
        partitions are then scanned for matches.
        """
        updates_df = updates_df.to(self.schema)
        partition_name = partition_by.cast("string")
        affected_partitions = set()
        if existing_partitions := set(self.parts):
            affected_partitions = set(
                updates_df.agg(collect_set(partition_name)).first()[0]
            )
        if key and existing_partitions - affected_partitions:
            matched_df = self.read(existing_partitions - affected_partitions).join(
                updates_df.select(*key).distinct(), list(key), "left_semi"
            )
            affected_partitions |= set(
                matched_df.agg(collect_set(partition_name)).first()[0]
            )
        self.replace(
            deduplicate(self.read(affected_partitions).unionByName(updates_df)),
            partition_by,
            affected_partitions,
            label,
        )

    def superseded(self) -> list[str]:
        """Return the data folders that the current snapshot no longer references."""
        referenced_dirs = {
            "/".join(path.split("/")[:2])
            for path in _current_state(self.folder)["parts"].values()
        }
        data_dirs = (f"data/{name}" for name in (self.folder / "data").names())
        return [
            (self.folder / path).path
            for path in data_dirs
            if path not in referenced_dirs
        ]

    @staticmethod
    def _new_place() -> str:
        return f"data/{uuid.uuid4().hex}"

    def _commit(
        self,
        new_paths: dict[str, str],
        cleared: Iterable[str] = (),
        label: str | None = None,
    ) -> None:
        manifest, cleared = _current_state(self.folder), set(cleared)
        partition_paths = {
            name: path
            for name, path in manifest["parts"].items()
            if name not in cleared
        } | new_paths
        JsonStateStore(self.folder / "versions").write(
            {
                "label": label,
                "schema": self.schema.jsonValue(),
                "parts": partition_paths,
            }
        )


class DayArchive:
    """An archive of named batches, partitioned by week so that reading specific days skips unrelated weeks."""

    def __init__(self, folder: Folder, schema: StructType | str, day_column: str):
        self.table = SnapshotTable(folder, schema, rebalance=False)
        self.day_column = day_column

    def add(self, batch_name: str, rows: DataFrame) -> list[date]:
        """Write a batch, overwriting any previous batch of the same name, and return its distinct days."""
        day = column(self.day_column)
        observation = Observation()
        old_partitions = [
            partition
            for partition in self.table.parts
            if partition.partition("_")[2] == batch_name
        ]
        observed_df = rows.observe(
            observation, collect_set(day).cast("array<string>").alias("days")
        )
        self.table.replace(
            observed_df,
            concat_ws("_", week_start(day), lit(batch_name)),
            old_partitions,
        )
        return sorted(map(date.fromisoformat, observation.get["days"]))

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days across all batches."""
        weeks = {(day - timedelta(days=day.weekday())).isoformat() for day in days}
        df = self.table.read(
            partition
            for partition in self.table.parts
            if partition.partition("_")[0] in weeks
        )
        return df.where(is_in_days(column(self.day_column), days))


def save(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite a snapshot table with ``rows`` and return the stored data."""
    table = SnapshotTable(folder, rows.schema)
    table.put(rows)
    return table.read()


def load(folder: Folder) -> DataFrame:
    """Read a table's current snapshot using the schema of its latest commit."""
    return SnapshotTable(folder, stored_schema(folder)).read()


def stored_schema(folder: Folder) -> StructType:
    """Return the schema of a snapshot table's latest commit."""
    manifest = _current_state(folder)
    if "schema" not in manifest:
        raise FileNotFoundError(f"no snapshot table at {folder.path}")
    return StructType.fromJson(manifest["schema"])


def save_all(output: Folder, **tables: DataFrame) -> tuple[DataFrame, ...]:
    """Save several tables concurrently, each to a subfolder named after it."""
    return tuple(
        run_concurrently(
            output.spark,
            (partial(save, df, output / name) for name, df in tables.items()),
        )
    )


def _current_state(folder: Folder) -> dict:
    return JsonStateStore(folder / "versions").read({"label": None, "parts": {}})


def _folder_name(value: Column) -> Column:
    """Encode and truncate a value to fit the 255-character file name limit, as Spark's escaping can triple its length."""
    return left(url_encode(value), lit(64))
