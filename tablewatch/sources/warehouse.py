"""Tables addressed by dataset and name, in a Spark catalog or in a folder of Parquet files."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructField

from tablewatch.frames import run_concurrently
from tablewatch.functions.clock import as_utc
from tablewatch.functions.values import column
from tablewatch.sources.folders import Folder

TABLE_KEY = ["dataset", "table_name"]

TableName = tuple[str, str]


class UnknownTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


@dataclass(frozen=True)
class Table:
    """A named table and its rows. ``required`` lists the columns declared non-nullable in storage."""

    dataset: str
    name: str
    rows: DataFrame
    required: frozenset[str] = frozenset()

    @property
    def folder_name(self) -> str:
        """The relative path for this table's results, with names URL-encoded to be path-safe."""
        return (
            f"dataset-{quote(self.dataset, safe='')}/table-{quote(self.name, safe='')}"
        )

    def field_mode(self, field: StructField) -> str:
        """Return REPEATED for arrays, otherwise NULLABLE or REQUIRED as declared, regardless of the data."""
        if isinstance(field.dataType, ArrayType):
            return "REPEATED"
        return (
            "NULLABLE"
            if field.nullable and field.name not in self.required
            else "REQUIRED"
        )

    def label(self, result_df: DataFrame) -> DataFrame:
        """Prepend ``dataset`` and ``table_name`` columns identifying this table to a result."""
        # Plain literals would be constant-folded into a downstream join condition, forcing a nested loop join.
        table_key = struct(
            lit(self.dataset).alias("dataset"), lit(self.name).alias("table_name")
        )
        return result_df.select(inline(array(table_key)), "*")

    def with_rows(self, df: DataFrame) -> "Table":
        """Return a copy of this table with different rows, such as a sample."""
        return replace(self, rows=df)

    def only(self, column_names: Iterable[str]) -> "Table":
        """Return a copy of this table with only the given columns."""
        return self.with_rows(
            self.rows.select(*(column(name) for name in column_names))
        )


class Warehouse(Protocol):
    """Interface for opening tables by dataset and name."""

    spark: SparkSession

    def table(self, dataset: str, name: str) -> Table:
        """Return the table with its current schema. Raise ``UnknownTableError`` if it does not exist."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """A warehouse whose datasets are the databases of a Spark catalog, by default the session's current catalog."""

    spark: SparkSession
    catalog: str | None = None

    def table(self, dataset: str, name: str) -> Table:
        parts = (
            (dataset, name) if self.catalog is None else (self.catalog, dataset, name)
        )
        identifier = ".".join("`" + part.replace("`", "``") + "`" for part in parts)
        if not self.spark.catalog.tableExists(identifier):
            raise UnknownTableError(".".join(parts))
        # Refresh so that a long-lived session does not run checks against a stale cached file listing.
        self.spark.catalog.refreshTable(identifier)
        return Table(dataset, name, self.spark.table(identifier))


@dataclass(frozen=True)
class FolderWarehouse:
    """A warehouse of ``<name>.parquet`` tables in one folder. ``datasets`` maps each table name to its dataset.

    A multi-file table uses the schema of its latest file; columns missing from older files are read as null. Schema
    merging would reveal added columns, but hide dropped ones.
    """

    spark: SparkSession
    path: str
    datasets: Mapping[str, str]

    def table(self, dataset: str, name: str) -> Table:
        location = Folder(self.spark, self.path) / f"{name}.parquet"
        if self.datasets.get(name) != dataset or not location.exists():
            raise UnknownTableError(f"{dataset}.{name}")
        latest_file = location.newest_file()
        df = self.spark.read.schema(
            self.spark.read.parquet(latest_file.path).schema
        ).parquet(location.path)
        return Table(dataset, name, df, latest_file.required_parquet_columns())


@dataclass(frozen=True)
class PointInTimeWarehouse:
    """A view of another warehouse that excludes rows created after ``moment``, used to backfill a missed run."""

    present: Warehouse
    moment: datetime
    time_column: str = "created_at"

    @property
    def spark(self) -> SparkSession:
        return self.present.spark

    def table(self, dataset: str, name: str) -> Table:
        table = self.present.table(dataset, name)
        if self.time_column not in table.rows.columns:
            return table
        created_at = column(self.time_column)
        return table.with_rows(
            table.rows.where(created_at.isNull() | (created_at <= as_utc(self.moment)))
        )


def open_tables(warehouse: Warehouse, table_names: Iterable[TableName]) -> list[Table]:
    """Open the given tables concurrently, since each requires a file listing and a metadata read."""
    return run_concurrently(
        warehouse.spark, (partial(warehouse.table, *name) for name in table_names)
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a SQL statement with ``:name`` parameters, which are bound as values and never interpolated.

    Each entry in ``tables`` is also bound as a parameter, referenced as ``IDENTIFIER(:name)``.
    """
    with _temp_views(spark, (tables or {}).items()) as views:
        return spark.sql(statement, args={**(parameters or {}), **views})


@contextmanager
def _temp_views(
    spark: SparkSession, tables: Iterable[tuple[str, DataFrame]]
) -> Iterator[dict[str, str]]:
    views = {}
    try:
        for parameter, df in tables:
            views[parameter] = f"bound_{uuid.uuid4().hex}"
            df.createTempView(views[parameter])
        yield views
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
