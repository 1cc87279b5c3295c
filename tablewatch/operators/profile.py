"""Profile any number of tables in one query plan, with flat (row per column) or nested (row per table) output."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tablewatch.frames import checkpoint, run_concurrently, union_all
from tablewatch.functions import values
from tablewatch.functions.clock import as_utc
from tablewatch.functions.rules import NUMERIC_STATISTICS
from tablewatch.operators import columns, distribution, frequencies
from tablewatch.operators.columns import Groups
from tablewatch.sources.warehouse import TABLE_KEY, Table

SCHEMA_FIELDS = "array<struct<column_name string, dtype string, field_mode string>>"
COLUMN_STATS = (
    "array<struct<column_name string, dtype string, null_rate double, cardinality bigint, mean double, std double, "
    "min_val double, max_val double, p25 double, p75 double, top_values array<string>>>"
)
PROFILE_SCHEMA = (
    "dataset string, table_name string, profiled_at timestamp, row_count bigint, "
    f"schema_fields {SCHEMA_FIELDS}, column_stats {COLUMN_STATS}"
)

_STATISTICS = {
    "row_count": "bigint",
    "null_count": "bigint",
    "cardinality": "bigint",
    **dict.fromkeys(NUMERIC_STATISTICS, "double"),
    "top_values": "array<string>",
}

Profiler = Callable[[Sequence[Table]], DataFrame]


def row_counts(tables: Sequence[Table]) -> DataFrame:
    """Return each table's exact ``row_count``. Columnar formats provide this without reading any column data."""
    return union_all(
        table.label(table.rows.agg(count("*").alias("row_count"))) for table in tables
    )


def column_profiles(
    tables: Sequence[Table],
    by: Groups | None = None,
    numeric: bool = True,
    cardinality: bool = True,
    top: bool = True,
) -> DataFrame:
    """Compute one exact, unrounded profile row per column, and per group if ``by`` provides grouping expressions.

    Row and null counts are always computed. The flags enable the more expensive statistics, which are otherwise null.
    ``cardinality`` and ``top`` share one shuffle of the distinct values. If either is set, ``numeric`` uses a
    checkpoint of the distinct numeric values; otherwise it rescans the numeric columns.
    """
    keys = [*(by or {}), "column_id"]
    needs_distinct = cardinality or top
    value_counts = (
        checkpoint(frequencies.number_frequencies(tables, by))
        if numeric and needs_distinct
        else None
    )
    counts = (
        frequencies.column_statistics(tables, by, top, value_counts)
        if needs_distinct
        else _missing_counts(tables, by)
    )
    if not numeric:
        return assemble_profiles(tables, [counts], keys)
    if needs_distinct:
        get_numeric_values = partial(frequencies.weighted_numbers, tables, value_counts)
    else:
        get_numeric_values = partial(columns.number_cells, tables, by)
    jobs = [
        lambda: checkpoint(counts),
        lambda: distribution.summarize(
            get_numeric_values(), keys, only=get_numeric_values, weighted=needs_distinct
        ),
    ]
    return assemble_profiles(tables, run_concurrently(counts.sparkSession, jobs), keys)


def rule_inputs(tables: Sequence[Table], by: Groups | None = None) -> DataFrame:
    """Compute only the statistics the detectors use. This shuffles counts and histograms, but no raw values."""
    return column_profiles(tables, by, cardinality=False, top=False)


def project_rule_inputs(rows: DataFrame, preserved_cols: Groups) -> DataFrame:
    """Shrink rows without changing their ``rule_inputs`` by reducing non-numeric columns to true or null."""

    def project_field(field: StructField) -> Column:
        value = values.column(field.name)
        return (
            value
            if values.is_numeric(field.dataType)
            else when(value.isNotNull(), True)
        )

    return rows.withColumns(
        {
            **{field.name: project_field(field) for field in rows.schema},
            **preserved_cols,
        }
    )


def null_profiles(tables: Sequence[Table], by: Groups | None = None) -> DataFrame:
    """Compute profiles with only row and null counts, in a single scan."""
    return column_profiles(tables, by, numeric=False, cardinality=False, top=False)


def numeric_moments(tables: Sequence[Table]) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each numeric column that has rows, in a single scan."""
    return (
        columns.number_cells(tables)
        .groupBy("column_id")
        .agg(*distribution.moment_aggregates())
    )


def table_profiles(
    tables: Sequence[Table], profiled_at: datetime, profiler: Profiler = column_profiles
) -> DataFrame:
    """Build one nested profile per table in ``PROFILE_SCHEMA``, the format used for storage and by the detectors."""
    nested = nest_profiles(profiler(tables)).withColumn(
        "profiled_at", lit(as_utc(profiled_at))
    )
    return nested.select(
        *TABLE_KEY, "profiled_at", "row_count", "schema_fields", "column_stats"
    )


def nested_field_tables(table: Table) -> list[Table]:
    """Flatten a table's structs and explode each of its arrays into separate tables that can be profiled."""
    schema = table.rows.schema
    struct_fields = [
        values.column(field.name)[child_name].alias(f"{field.name}.{child_name}")
        for field in schema
        if isinstance(field.dataType, StructType)
        for child_name in field.dataType.names
    ]
    array_cols = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    selections = [
        struct_fields,
        *([explode(values.column(name)).alias(f"{name}[]")] for name in array_cols),
    ]
    return [
        Table(table.dataset, table.name, table.rows.select(*selection))
        for selection in selections
        if selection
    ]


def nested_field_profiles(tables: Sequence[Table]) -> DataFrame:
    """Profile struct fields and array elements one level deep, without quartiles or top values."""
    flattened = [child for table in tables for child in nested_field_tables(table)] or [
        tables[0].only([])
    ]
    return assemble_profiles(
        flattened,
        [frequencies.column_statistics(flattened), numeric_moments(flattened)],
    )


def assemble_profiles(
    tables: Sequence[Table],
    parts: Sequence[DataFrame],
    keys: Sequence[str] = ("column_id",),
) -> DataFrame:
    """Merge DataFrames of partial statistics into full profile rows, filling missing statistics with null."""
    unioned = union_all(parts)
    available_stats = [name for name in _STATISTICS if name in unioned.columns]
    merged = unioned.groupBy(*keys).agg(
        *(first(name, ignorenulls=True).alias(name) for name in available_stats)
    )
    derived = {
        name: lit(None).cast(dtype)
        for name, dtype in _STATISTICS.items()
        if name not in available_stats
    }
    derived["null_rate"] = try_divide("null_count", "row_count")
    if "top_values" in available_stats:
        formatted = transform(
            "top_values", lambda key: values.format_value_key(key, col("dtype"))
        )
        derived["top_values"] = coalesce(formatted, array())
    return columns.with_column_metadata(merged, tables).withColumns(derived)


def round_statistics(profiles: DataFrame) -> DataFrame:
    """Round the null rate and numeric statistics, as is done before any rule is evaluated."""
    return profiles.withColumns(
        {
            name: values.round_statistic(name)
            for name in ("null_rate", *NUMERIC_STATISTICS)
        }
    )


def nest_profiles(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per table and group with ``row_count``, ``schema_fields`` and rounded ``column_stats``.

    Both arrays are sorted by column ordinal.
    """

    def collect_sorted(array_ddl: str) -> Column:
        entry = struct(*DataType.fromDDL(array_ddl).elementType.names).alias("entry")
        return sort_array(collect_list(struct("ordinal", entry)))["entry"]

    return (
        round_statistics(profiles)
        .groupBy(*TABLE_KEY, *by)
        .agg(
            F.max("row_count").alias("row_count"),
            collect_sorted(SCHEMA_FIELDS).alias("schema_fields"),
            collect_sorted(COLUMN_STATS).alias("column_stats"),
        )
    )


def _missing_counts(tables: Sequence[Table], by: Groups | None) -> DataFrame:
    counts = columns.aggregate_columns(
        tables, lambda field: count(values.present(field)), by
    )
    return counts.withColumn("null_count", col("row_count") - col("value")).drop(
        "value"
    )
