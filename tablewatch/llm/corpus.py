"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablewatch.frames import join_null_safe, checkpoint_and_measure
from tablewatch.functions.values import column
from tablewatch.llm.arrays import run_starts
from tablewatch.sources.folders import work_folder

# The join key includes the text hash so rows with a null or duplicate id don't pick up another text's positions.
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash int"
CHUNK_BYTES = 2**20
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``DOC_KEY`` columns, ``text`` and any extra columns, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Apply ``select_keyed_texts``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return select_keyed_texts(docs, struct(*map(column, docs.columns)).alias("row"))


def take_keys(batch: pa.RecordBatch, indices: np.ndarray) -> Columns:
    """Return the batch's ``DOC_KEY`` columns at the given row indices."""
    return {name: batch[name].take(indices) for name in DOC_KEY}


def join_findings(df: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join ``findings``, which has one row per ``DOC_KEY``, to the texts.

    Broadcasts the findings if they are small enough and uses a shuffle hash join otherwise, so texts are never sorted.
    """
    measured = checkpoint_and_measure(findings)
    return join_null_safe(
        df,
        measured.rows.hint("broadcast" if measured.is_small else "shuffle_hash"),
        DOC_KEY,
        how,
    )


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared work directory. Unlike a checkpoint, this allows column pruning."""
    path = work_folder(df.sparkSession, purpose).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a size.

    The executor and its Python worker hold several off-heap copies of each batch, and neither releases that
    memory. Spark's 64 MB default can therefore run a small executor out of memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the named columns it yields to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes`` of ``text`` to bound task memory. Rows are never split."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // chunk_bytes
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(chunk_ids)), batch.num_rows]
            ):
                yield func(batch.slice(start, end - start))

    return map_batches(df, process_chunks, schema)


def merge_spans(spans: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Merge overlapping or adjacent half-open spans ``[start, end)`` per key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_group_starts = spans.withColumn(
        "opening",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    merged = with_group_starts.select(
        *keys, F.max("opening").over(window).alias("start"), "end"
    )
    return merged.groupBy(*keys, "start").agg(F.max("end").alias("end"))
