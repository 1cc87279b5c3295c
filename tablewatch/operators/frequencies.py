"""Exact counts of every column's distinct values, and the statistics that come from them."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType, FloatType, StructField

from tablewatch import limits
from tablewatch.frames import union_all
from tablewatch.functions import values
from tablewatch.operators import columns, ordered
from tablewatch.operators.columns import Groups
from tablewatch.sources.warehouse import Table

TOP_VALUES = 5
# Decimals of up to this many digits come back unchanged from a double.
DOUBLE_DIGITS = 15

# The forms in which numbers and timestamps are counted, with their types.
_NUMERIC_STORAGE_TYPES = {
    "integer": "bigint",
    "double": "double",
    "long_decimal": "string",
}


def value_frequencies(
    tables: Sequence[Table],
    by: Groups | None = None,
    whole_values: bool = True,
    numbers: DataFrame | None = None,
) -> DataFrame:
    """The ``frequency`` of every distinct ``value`` of every column as text, null standing for the missing ones.

    A hot value is summed before the shuffle. Numbers become text only after it, and not at all where ``is_missing`` is
    read in place of ``value``. Without ``whole_values``, long values travel as their digests. A caller that has the
    ``number_frequencies`` already passes them as ``numbers``.
    """
    text = col("value") if whole_values else values.hash_long_text(col("value"))
    texts = _count(_unpivot_columns(tables, "text", by).withColumn("value", text))
    counted = union_all(
        [texts, number_frequencies(tables, by) if numbers is None else numbers]
    )
    missing = isnull("value") & isnull(_as_double())
    return counted.withColumns({"value": _as_text(tables), "is_missing": missing}).drop(
        *_NUMERIC_STORAGE_TYPES
    )


def number_frequencies(tables: Sequence[Table], by: Groups | None = None) -> DataFrame:
    """The ``frequency`` of every distinct value of the numeric and timestamp columns, missing ones included.

    A value stands in one of ``integer``, ``double`` and ``long_decimal``; the others are null.
    """
    return union_all(
        _count(_unpivot_columns(tables, form, by)).withColumnRenamed("value", form)
        for form in _NUMERIC_STORAGE_TYPES
    )


def weighted_numbers(
    tables: Sequence[Table], numbers: DataFrame, only: Collection[int] | None = None
) -> DataFrame:
    """Like ``columns.number_cells``, but from the ``number_frequencies``: a cell stands for ``frequency`` values."""
    types = _column_types(tables)
    wanted = [
        index
        for index in (types if only is None else only)
        if values.is_numeric(types[index])
    ]
    return (
        numbers.where(col("column_id").isin(wanted))
        .withColumn("value", _as_double())
        .drop(*_NUMERIC_STORAGE_TYPES)
    )


def column_statistics(
    tables: Sequence[Table],
    by: Groups | None = None,
    top: bool = False,
    numbers: DataFrame | None = None,
) -> DataFrame:
    """Each column's ``row_count``, ``null_count`` and ``cardinality`` and, in rows of their own, its ``top_values``.

    Both kinds of row are read from the same shuffle, and from ``numbers`` if those are counted already.
    """
    keys = [*(by or {}), "column_id"]
    frequencies = value_frequencies(tables, by, whole_values=top, numbers=numbers)
    counts = _count_values(frequencies, tables, by)
    if not top:
        return counts
    ranked = sort_array(collect_list(struct("value_rank", "value")))["value"]
    return union_all(
        [
            counts,
            top_k_values(frequencies, keys)
            .groupBy(*keys)
            .agg(ranked.alias("top_values")),
        ]
    )


def top_k_values(
    frequencies: DataFrame, keys: Sequence[str], count: int = TOP_VALUES
) -> DataFrame:
    """Each group's ``count`` most frequent values with their ``value_rank``; ties go to the smaller value."""
    # Missing values are ranked last and dropped afterwards. A filter up front would be pushed below the shuffle, which
    # could then no longer be shared with the counts.
    value = col("value")
    leaders = ordered.first_rows(
        frequencies, keys, [value.isNull(), desc("frequency"), value], count
    )
    return leaders.where(value.isNotNull()).withColumnRenamed("place", "value_rank")


def top_values(tables: Sequence[Table], count: int = TOP_VALUES) -> DataFrame:
    """Each column's most frequent values, with ``value_rank``, ``value_text`` and ``frequency``."""
    leaders = columns.with_column_metadata(
        top_k_values(value_frequencies(tables), ["column_id"], count), tables
    )
    return leaders.withColumn(
        "value_text", values.format_value_key(col("value"), col("dtype"))
    ).drop("value", "is_missing")


def low_cardinality_columns(
    tables: Sequence[Table], limit: int = limits.LOW_CARDINALITY
) -> DataFrame:
    """The columns with 1 to ``limit`` distinct values, with their exact ``cardinality`` and ``value_count``.

    A first scan sets one of 64 bits for each value. A column with more than ``limit`` bits set certainly has too many
    values, so keys and free text are ruled out without being shuffled.
    """

    def bits_set(field: StructField) -> Column:
        bit = call_function(
            "shiftleft", lit(1).cast("long"), F.hash(values.to_hashable(field))
        )
        return bit_count(bit_or(when(values.present(field).isNotNull(), bit)))

    screened = columns.aggregate_columns(tables, bits_set).where(col("value") <= limit)
    candidates = {row.column_id for row in screened.collect()}
    narrowed = [
        table.only(
            [field.name for index, field in fields.items() if index in candidates]
        )
        for table, fields in columns.enumerate_fields(tables)
    ]
    few = column_statistics(narrowed).where(col("cardinality").between(1, limit))
    return columns.with_column_metadata(
        few.withColumn("value_count", col("row_count") - col("null_count")), narrowed
    )


def content_metrics(tables: Sequence[Table]) -> DataFrame:
    """Per column, figures that a faulty copy would change: rows, nulls, distinct values and the length of its text."""
    length = coalesce(F.sum(F.length("value") * col("frequency")), lit(0)).alias(
        "total_length"
    )
    # With every column as text there is one scan instead of one per type, which matters for CSV and JSON.
    texts = [
        table.with_rows(
            table.rows.select(
                *(
                    values.value_key(field).alias(field.name)
                    for field in table.rows.schema
                )
            )
        )
        for table in tables
    ]
    figures = columns.with_column_metadata(
        _count_values(value_frequencies(texts), tables, None, length), tables
    )
    return figures.withColumn(
        "total_length", when(col("type_family") == "string", col("total_length"))
    )


def _column_types(tables: Sequence[Table]) -> dict[int, DataType]:
    return {
        index: field.dataType
        for _, fields in columns.enumerate_fields(tables)
        for index, field in fields.items()
    }


def _storage_type(kind: DataType) -> str:
    """The cheapest form that keeps all values of a type apart: one of ``_NUMBER_FORMS``, or text."""
    if isinstance(kind, DecimalType):
        return "double" if kind.precision <= DOUBLE_DIGITS else "long_decimal"
    if isinstance(kind, FloatType):
        return "double"
    return {"bigint": "integer", "double": "double", "string": "text"}[
        values.key_type(kind)
    ]


def _unpivot_columns(
    tables: Sequence[Table], form: str, by: Groups | None
) -> DataFrame:
    """The cells of the columns that are counted in this form."""
    chosen = {
        index
        for index, kind in _column_types(tables).items()
        if _storage_type(kind) == form
    }
    if form == "double":
        return columns.number_cells(tables, by, chosen)
    kind = _NUMERIC_STORAGE_TYPES.get(form, "string")
    return columns.unpivot_columns(
        tables, lambda index, _: index in chosen, values.typed_key, kind, by
    )


def _count(cells: DataFrame) -> DataFrame:
    """Each distinct cell with its ``frequency``. Grouping turns -0.0 into 0.0."""
    return cells.groupBy(*cells.drop("value").columns, "value").agg(
        F.count("*").alias("frequency")
    )


def _as_double() -> Column:
    return coalesce(*(col(form).cast("double") for form in _NUMERIC_STORAGE_TYPES))


def _as_text(tables: Sequence[Table]) -> Column:
    """A counted value as its column's own type spells it, such as 0.50 for a decimal."""
    types = _column_types(tables)
    text = when(
        isnull("double"),
        coalesce("value", "long_decimal", col("integer").cast("string")),
    )
    for kind in dict.fromkeys(
        own for own in types.values() if _storage_type(own) == "double"
    ):
        of_kind = col("column_id").isin(
            [index for index, own in types.items() if own == kind]
        )
        text = text.when(of_kind, col("double").cast(kind).cast("string"))
    return text


def _count_values(
    frequencies: DataFrame, tables: Sequence[Table], by: Groups | None, *more: Column
) -> DataFrame:
    if not by:
        frequencies = union_all(
            [frequencies, columns.ids(tables).withColumn("frequency", lit(0))]
        )
    return frequencies.groupBy(*(by or {}), "column_id").agg(
        F.sum("frequency").alias("row_count"),
        F.sum(when(col("is_missing"), col("frequency")).otherwise(0)).alias(
            "null_count"
        ),
        count_if(~col("is_missing")).alias("cardinality"),
        *more,
    )
