"""DataFrame helpers for checkpointing, size-aware lookup joins and null-safe joins."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablewatch.functions.values import column
from tablewatch.sources.folders import shared_folder

BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SHARE = 0.005
HOT_KEY_SALTS = 256
STREAM_SALTS = 16
CONCURRENT_JOBS = 8

Result = TypeVar("Result")


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.size <= BROADCAST_BYTES

    def where(self, condition: Column) -> "Measured":
        """Filter rows, keeping ``count`` and ``size`` as upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns, keeping ``size`` as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with(rows: DataFrame, **metrics: Column) -> tuple[Measured, dict]:
    """Checkpoint a DataFrame, computing its size and the named aggregate metrics in the same pass."""
    observation = Observation()
    size_metrics = {
        "_count": F.count("*"),
        "_size": F.sum(_estimate_row_bytes(rows.schema)),
    }
    checkpointed = checkpoint(
        rows.observe(
            observation,
            *(expr.alias(name) for name, expr in (metrics | size_metrics).items()),
        )
    )
    observed = observation.get
    return (
        Measured(checkpointed, observed.pop("_count"), observed.pop("_size") or 0),
        observed,
    )


def checkpoint_and_measure(rows: DataFrame) -> Measured:
    """Checkpoint a DataFrame, computing its size in the same pass."""
    return checkpoint_with(rows)[0]


def join_lookup(
    facts: DataFrame, table: Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a smaller lookup table with null-safe equality, mitigating key skew.

    The lookup table is broadcast if it is small enough. Otherwise, an extra pass over the fact keys finds hot keys,
    which are salted and have their lookup rows replicated. Streams cannot be scanned up front, so every key is salted.
    """
    if table.is_small:
        return join_null_safe(facts, broadcast(table.rows), keys, how)
    if facts.isStreaming:
        num_salts = lit(STREAM_SALTS)
    else:
        key_hash = xxhash64(
            *(column(key).cast(facts.schema.toNullable()[key].dataType) for key in keys)
        )
        hot_key_hashes = (
            facts.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_SHARE)
            .first()[0]
        )
        num_salts = when(key_hash.isin(hot_key_hashes), HOT_KEY_SALTS).otherwise(1)
    # Salting by partition id distributes even identical rows and, unlike a random salt, is stable across task retries.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = table.rows.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}

    def build_condition(key: str) -> Column:
        """Use plain equality if either side is non-nullable: it is equivalent and allows a faster hash table."""
        left_key = column(key)
        right_key = col(aliases[key])
        return (
            left_key.eqNullSafe(right_key)
            if left.schema[key].nullable and right.schema[key].nullable
            else left_key == right_key
        )

    join_condition = reduce(operator.and_, map(build_condition, keys))
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_computed_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated once. Plain ``withColumn`` would inline it into every filter that uses it."""
    return rows.withColumn(name, explode(array(value)))


def melt(
    rows: DataFrame,
    values: Mapping,
    keep: Sequence[Column | str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Unpivot ``values`` to long format: the ``keep`` columns, each entry's key as ``label``, and its ``value``."""
    exploded = rows.select(
        *keep, posexplode(array(*values.values())).alias("_place", "value")
    )
    labels = lit(list(values))
    # The fallback is never used. It marks the label as non-nullable for the planner, which speeds up joins on it.
    return exploded.withColumn(
        label, coalesce(labels[col("_place")], lit(next(iter(values))))
    ).drop("_place")


def unnest(
    rows: DataFrame, structs: Column | str, *keep: Column | str, number: str = "seq"
) -> DataFrame:
    """Explode an array of structs into rows with the ``keep`` columns, a 1-based position and the struct fields."""
    exploded = rows.select(*keep, posexplode(structs).alias(number, "_element"))
    return (
        exploded.withColumn(number, col(number) + 1)
        .select("*", "_element.*")
        .drop("_element")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by name, filling missing columns with null. A balanced tree keeps plan analysis fast for many inputs."""
    dfs = list(dfs)
    if len(dfs) <= 2:
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
    middle = len(dfs) // 2
    return union_all([union_all(dfs[:middle]), union_all(dfs[middle:])])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation for metadata such as column names, so the planner knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in struct_type)
        )
        .limit(0)
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, waiting for all of them before raising the first failure."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _estimate_row_bytes(
    schema: StructType, get_field: Callable[[str], Column] = column
) -> Column:
    size = lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(get_field(field.name)), lit(0))
        elif isinstance(field.dataType, StructType):
            size += _estimate_row_bytes(field.dataType, get_field(field.name).getField)
        elif isinstance(field.dataType, (ArrayType, MapType, VariantType)):
            size += coalesce(octet_length(to_json(get_field(field.name))), lit(0))
    return size
