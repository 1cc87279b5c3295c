"""Pack tokenized documents into fixed-length training sequences using shortest-pack-first histogram packing.

The packing is solved on the histogram of chunk lengths, which has at most ``capacity`` entries regardless of corpus
size (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). Each chunk is then ranked among
chunks of the same length, and that rank determines its slot.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tablewatch.frames import create_local_df
from tablewatch.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)
from tablewatch.llm.byte_bpe import ByteBpe
from tablewatch.llm.corpus import Columns, select_keyed_texts, map_texts, store

SEQUENCE_TOKENS = 2048
SALTS_PER_PARTITION = 4


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences, each holding chunks of these ``lengths`` totalling ``used`` tokens."""

    used: int
    lengths: tuple[int, ...]
    packs: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (packed as little-endian uint32). Null or empty text produces one chunk containing only ``eos_id``. Every row is
    processed, including duplicates and rows with a null id; other columns are ignored.
    """
    tokenizer = ByteBpe(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        doc_indices = segment_ids(chunk_counts)
        start = concat_ranges(0, chunk_counts) * capacity
        length = np.minimum(doc_tokens[doc_indices] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False),
                counts_to_offsets(length),
            ),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        select_keyed_texts(docs).select("doc_id", "text"), chunk_batch, schema
    )


def place(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence. Both start at 0 and leave no gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are passed through,
    but existing ``sequence_id`` and ``offset`` columns are overwritten. Equal-length chunks are assigned slots in an
    order that depends only on ``doc_id``, ``start`` and the number of shuffle partitions. Empty input returns no rows.
    """
    stored = store(
        chunks.drop("sequence_id", "offset").select(
            "length", struct("*").alias("piece")
        ),
        "pieces",
    )
    histogram = dict(stored.groupBy("length").count().limit(capacity + 1).collect())

    # At most 2 * capacity patterns, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = create_local_df(
        chunks.sparkSession,
        _iter_pattern_slots(shortest_pack_first(histogram, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, first_offset long, repeats long",
    )
    ranked = _rank_within_length(_with_salt(stored, histogram))
    assigned = ranked.join(broadcast(slots), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each sequence's ordered ``pieces`` (for attention masks) and ``input_ids`` padded to ``capacity``."""

    @arrow_udf("array<int>")
    def pad_sequences(packed: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(packed)
        ids = np.full((len(packed), capacity), pad_id, np.int32)
        ids[np.arange(capacity) < np.diff(offsets)[:, None] // 4] = data.view("<u4")
        return pa.FixedSizeListArray.from_arrays(ids.ravel(), capacity).cast(
            pa.list_(pa.int32())
        )

    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        pad_sequences(concatenated_ids).alias("input_ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest pack, creating a new pack only when a chunk does not fit.

    Packs with identical contents are updated together, so each length adds at most two patterns.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(shortest.packs, remaining)
            if n_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - n_assigned)
                )
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.used + length, (*shortest.lengths, length), n_assigned
                ),
            )
            remaining -= n_assigned
        while remaining:
            repeats = min(capacity // length, remaining)
            n_new_packs, remaining = divmod(remaining, repeats)
            heapq.heappush(
                patterns,
                PackingPattern(repeats * length, (length,) * repeats, n_new_packs),
            )
    return sorted(patterns, reverse=True)


def _iter_pattern_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks and the starting position for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.packs
            yield length, first_rank, next_rank[length], sequence_id, offset, repeats
            offset += repeats * length
        sequence_id += pattern.packs


def _with_salt(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a ``salt`` column to reduce skew, allocating salts to each length in proportion to its chunk count.

    Rounding up adds less than one salt per length, so the number of (length, salt) pairs is bounded for any input size.
    """
    spark = chunks.sparkSession
    num_salts = SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_chunks = sum(histogram.values())
    salt_counts = [
        (length, -(-num_salts * count // num_chunks))
        for length, count in histogram.items()
    ]
    joined = chunks.join(
        broadcast(create_local_df(spark, salt_counts, "length long, salts long")),
        "length",
    )
    return joined.withColumn(
        "salt", pmod(xxhash64("piece.doc_id", "piece.start"), col("salts"))
    ).drop("salts")


def _rank_within_length(salted: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, offsetting row numbers within a salt by the counts of preceding salts."""
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", salt_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("piece.doc_id", "piece.start")
    )
    numbered = salted.withColumn("within", row_number).join(
        broadcast(offsets), ["length", "salt"]
    )
    return numbered.withColumn("rank", col("before") + col("within") - 1)
