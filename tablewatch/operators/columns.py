"""Unpivot the columns of many tables with arbitrary schemas into one long-format DataFrame.

Every column of every table gets a ``column_id``. Statistics are aggregated by that ID, so the number of shuffles does
not grow with the number of columns, and no ``count_distinct`` expands the rows. ``group_by`` holds optional named
grouping expressions, such as the day, for per-group statistics.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode
from pyspark.sql.types import StructField

from tablewatch.frames import create_local_df, melt, union_all
from tablewatch.functions import values
from tablewatch.sources.warehouse import Table

# At about twice this many columns, Spark generates a method too long for the JVM to JIT-compile, which runs ten times
# slower. Columnar files are still read only once, as each scan reads different columns.
COLUMNS_PER_SCAN = 40

_COLUMN_METADATA_SCHEMA = (
    "column_id int, dataset string, table_name string, ordinal int, column_name string, dtype string, "
    "type_family string, field_mode string, is_numeric boolean"
)

Groups = Mapping[str, Column]
Fields = dict[int, StructField]
FieldPredicate = Callable[[int, StructField], bool]


def enumerate_fields(tables: Sequence[Table]) -> Iterator[tuple[Table, Fields]]:
    """Yield each table with its fields keyed by ``column_id``."""
    start_id = 0
    for table in tables:
        yield table, dict(enumerate(table.rows.schema, start=start_id))
        start_id += len(table.rows.schema)


def ids(tables: Sequence[Table]) -> DataFrame:
    """Return one row per ``column_id``. Add these to an aggregation's input to retain the columns of empty tables."""
    column_count = sum(len(table.rows.columns) for table in tables)
    return (
        tables[0]
        .rows.sparkSession.range(0, column_count, numPartitions=1)
        .select(col("id").cast("int").alias("column_id"))
    )


def describe(tables: Sequence[Table]) -> DataFrame:
    """Return each top-level column's ID, table, 1-based position, name, type and mode. No data is read."""
    rows = [
        (
            column_id,
            table.dataset,
            table.name,
            ordinal,
            field.name,
            field.dataType.simpleString(),
            values.type_family(field.dataType),
            table.field_mode(field),
            values.is_numeric(field.dataType),
        )
        for table, fields in enumerate_fields(tables)
        for ordinal, (column_id, field) in enumerate(fields.items(), start=1)
    ]
    return create_local_df(tables[0].rows.sparkSession, rows, _COLUMN_METADATA_SCHEMA)


def with_column_metadata(statistics: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Replace ``column_id`` with the metadata columns from ``describe``."""
    return statistics.join(describe(tables), "column_id").drop("column_id")


def aggregate_columns(
    tables: Sequence[Table],
    agg_fn: Callable[[StructField], Column],
    group_by: Groups | None = None,
) -> DataFrame:
    """Aggregate columns in wide format, then unpivot to a ``row_count`` and ``value`` per group and ``column_id``."""
    dfs = []
    for table, fields in _batch_fields(tables):
        results = array(*(agg_fn(field) for field in fields.values())).alias("results")
        wide_df = table.rows.groupBy(*_alias_group_columns(group_by)).agg(
            count("*").alias("row_count"), results
        )
        long_df = wide_df.select(
            *(group_by or {}),
            "row_count",
            posexplode("results").alias("column_id", "value")
        )
        dfs.append(long_df.withColumn("column_id", col("column_id") + min(fields)))
    return union_all(dfs)


def unpivot_columns(
    tables: Sequence[Table],
    predicate: FieldPredicate,
    value_fn: Callable[[StructField], Column],
    dtype: str,
    group_by: Groups | None = None,
) -> DataFrame:
    """Unpivot the columns matching ``predicate`` into group keys, ``column_id`` and a ``value`` of type ``dtype``."""
    dfs = [
        melt(
            table.rows,
            {column_id: value_fn(field) for column_id, field in fields.items()},
            _alias_group_columns(group_by),
            "column_id",
        )
        for table, fields in _batch_fields(tables, predicate)
    ]
    return union_all(
        dfs
        or [
            melt(
                tables[0].rows.limit(0),
                {0: lit(None).cast(dtype)},
                _alias_group_columns(group_by),
                "column_id",
            )
        ]
    )


def number_cells(
    tables: Sequence[Table],
    group_by: Groups | None = None,
    only: Collection[int] | None = None,
) -> DataFrame:
    """Unpivot numeric columns as doubles, optionally restricted to the column IDs in ``only``."""

    def is_selected(column_id: int, field: StructField) -> bool:
        return values.is_numeric(field.dataType) and (only is None or column_id in only)

    return unpivot_columns(tables, is_selected, values.as_number, "double", group_by)


def _batch_fields(
    tables: Sequence[Table], predicate: FieldPredicate | None = None
) -> Iterator[tuple[Table, Fields]]:
    """Yield each table's fields that match ``predicate``, in batches of at most ``COLUMNS_PER_SCAN``."""
    for table, fields in enumerate_fields(tables):
        selected = [
            entry for entry in fields.items() if predicate is None or predicate(*entry)
        ]
        for start in range(0, len(selected), COLUMNS_PER_SCAN):
            yield table, dict(selected[start : start + COLUMNS_PER_SCAN])


def _alias_group_columns(group_by: Groups | None) -> list[Column]:
    return [expr.alias(name) for name, expr in (group_by or {}).items()]
