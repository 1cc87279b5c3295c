"""Remove passages that occur more than once in a corpus, using relative Lempel-Ziv parsing.

Parsing every document against every reference block would be quadratic, so blocks are partitioned by content and each
document is compared only with the blocks that can yield a long factor:

1. Each window of ``min_words`` words has an anchor, its minimum k-gram hash. Adjacent windows with the same anchor form
   a passage. Identical windows have the same anchor, so a passage whose anchor occurs only once has no duplicates.
2. The remaining passages are shuffled by anchor into reference blocks. Each block is indexed, and each passage is
   parsed greedily against the rest of its block (``factors``). Hashes are used only for partitioning; the parse
   compares the actual words.
3. A hot anchor is salted to shard its passages across several blocks. These blocks also emit the hashes of their
   distinct windows, which are used to find duplicates across blocks.

Words are split on ASCII whitespace and compared without normalization.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    pmod,
    struct,
    xxhash64,
)

from tablewatch.frames import join_null_safe, join_lookup, checkpoint_and_measure
from tablewatch.llm import corpus
from tablewatch.llm.arrays import (
    coverage_mask,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    sliding_min,
)
from tablewatch.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, Columns, take_keys
from tablewatch.llm.factors import long_factors
from tablewatch.llm.words import VERBATIM, Words, gram_hashes

MIN_WORDS = 35
PASSAGES_PER_SHARE = 512
BLOCK_PASSAGES = 1024


def find_duplicate_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the maximal spans covered by windows of ``min_words`` words that also occur elsewhere, in any document.

    Returns the document key and zero-based word offsets ``start`` and ``end``. Every occurrence is reported, including
    the first.
    """
    texts = corpus.select_keyed_texts(docs)
    anchors = corpus.store(_find_anchors(texts, min_words), "anchors")
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("in_all"),
        ceil(F.count("*") / PASSAGES_PER_SHARE).alias("shares"),
    )
    candidates = join_lookup(
        anchors,
        checkpoint_and_measure(anchor_counts.where("in_all > 1").drop("in_all")),
        ["anchor"],
    ).groupBy(*DOC_KEY)
    candidates = candidates.agg(
        collect_set(struct("anchor", "shares", "start", "end")).alias("passages")
    )
    passages = _extract_passages(
        join_null_safe(texts, candidates.hint("shuffle_hash"), DOC_KEY)
    )
    salt = pmod(xxhash64(*DOC_KEY, "start"), col("shares"))
    blocks = (
        passages.withColumn("share", salt)
        .repartition("anchor", "share")
        .sortWithinPartitions("anchor", "share")
    )
    parsed = corpus.store(
        _find_passage_duplicates(blocks, min_words, BLOCK_PASSAGES), "factors"
    )

    window_hashes = parsed.where("window IS NOT NULL")
    duplicate_windows = checkpoint_and_measure(
        window_hashes.groupBy("anchor", "window")
        .count()
        .where("count > 1")
        .drop("count")
    )
    cross_block_spans = join_lookup(
        window_hashes, duplicate_windows, ["anchor", "window"]
    )
    return corpus.merge_spans(
        parsed.where("window IS NULL").unionByName(cross_block_spans)
    )


def remove_duplicate_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate spans, returning ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for each row.

    ``kept_text`` is the remaining words joined by single spaces. Duplicates are detected in the input only; the result
    is not rescanned. A null or empty text has no words, and nothing is removed from a text shorter than ``min_words``.
    Identical rows count as duplicates of each other and each get an output row, as do rows with null ids. Other columns
    are ignored, and empty input returns no rows.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], VERBATIM)
        base_offsets = words.text_offsets[
            pc.list_parent_indices(batch["spans"]).to_numpy()
        ]
        start, end = (
            field.to_numpy() + base_offsets
            for field in batch["spans"].flatten().flatten()
        )
        retained = words.where(~coverage_mask(len(words), start, end))
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - retained.counts,
            "kept_text": retained.phrases(
                retained.text_offsets[:-1], retained.text_offsets[1:]
            ),
        }

    spans = (
        find_duplicate_spans(docs, min_words)
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    texts_with_spans = corpus.join_findings(corpus.select_keyed_texts(docs), spans)
    return corpus.map_texts(
        texts_with_spans,
        remove_spans,
        "doc_id long, n_words long, n_removed long, kept_text string",
    )


def _find_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each passage's offsets, anchor and anchor occurrence count. Every window is in exactly one passage."""
    gram_size = min_words // 3 + 1
    grams_per_window = min_words - gram_size + 1

    def compute_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], VERBATIM)
        text_ids, start = words.windows(min_words)
        grams = gram_hashes(words.hashes(), gram_size).view(np.int64)
        anchors = sliding_min(grams, grams_per_window)[start]
        # Periodic text keeps the same anchor indefinitely, so split long runs to bound the passage length.
        run_lengths = np.diff(
            np.flatnonzero(run_starts(text_ids, anchors)), append=len(start)
        )
        is_first = concat_ranges(0, run_lengths) % grams_per_window == 0
        text_ids = text_ids[is_first]
        anchors = anchors[is_first]
        end = start[np.roll(is_first, -1)] + min_words
        start = start[is_first]
        gram_counts = end - start - gram_size + 1
        is_anchor = grams[concat_ranges(start, gram_counts)] == np.repeat(
            anchors, gram_counts
        )
        return take_keys(batch, text_ids) | {
            "anchor": anchors,
            "occurrences": np.diff(
                counts_to_offsets(is_anchor)[counts_to_offsets(gram_counts)]
            ),
            "start": start - words.text_offsets[text_ids],
            "end": end - words.text_offsets[text_ids],
        }

    return corpus.map_texts(
        texts,
        compute_anchors,
        f"{DOC_KEY_SCHEMA}, anchor long, occurrences int, start int, end int",
    )


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Extract the text of each candidate passage from its document."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], VERBATIM)
        text_ids = pc.list_parent_indices(batch["passages"]).to_numpy()
        anchors, shard_counts, start, end = (
            field.to_numpy() for field in batch["passages"].flatten().flatten()
        )
        passages = words.phrases(
            words.text_offsets[text_ids] + start, words.text_offsets[text_ids] + end
        )
        return take_keys(batch, text_ids) | {
            "anchor": anchors,
            "shares": shard_counts,
            "start": start,
            "text": passages,
        }

    return corpus.map_texts(
        texts,
        extract_batch,
        f"{DOC_KEY_SCHEMA}, anchor long, shares long, start int, text string",
    )


def _find_passage_duplicates(
    passages: DataFrame, min_words: int, passages_per_block: int
) -> DataFrame:
    """Return duplicate spans within each block (null ``window``), plus the distinct windows of salted anchors."""

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _regroup_into_blocks(batches, passages_per_block):
            words = Words.split(block["text"], VERBATIM)
            start, end = long_factors(words.ids(), words.text_offsets, min_words)
            yield _to_document_spans(block, words, start, end) | {
                "window": pa.nulls(len(start))
            }
            is_salted = block["shares"].to_numpy() > 1
            if is_salted.any():
                passage_ids, start = words.windows(min_words)
                start = start[is_salted[passage_ids]]
                window_hashes, first_indices = np.unique(
                    gram_hashes(words.hashes(), min_words)[start], return_index=True
                )
                yield _to_document_spans(
                    block, words, start[first_indices], start[first_indices] + min_words
                ) | {"window": window_hashes.view(np.int64)}

    return corpus.map_batches(
        passages,
        parse_blocks,
        f"{DOC_KEY_SCHEMA}, start int, end int, anchor long, window long",
    )


def _regroup_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted passages into blocks of about ``size`` rows without splitting an (``anchor``, ``share``) group."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = np.flatnonzero(
            run_starts(buffer["anchor"].to_numpy(), buffer["share"].to_numpy())
        )
        block_starts = group_starts[run_starts(group_starts // size)]
        yield from (
            buffer.slice(start, count)
            for start, count in zip(block_starts, np.diff(block_starts))
        )
        buffer = buffer.slice(block_starts[-1])
    if buffer is not None:
        yield buffer


def _to_document_spans(
    block: pa.RecordBatch, words: Words, start: np.ndarray, end: np.ndarray
) -> Columns:
    """Convert block-relative word spans to spans in their source documents."""
    passage_ids = segment_ids(words.counts)[start]
    shift = (block["start"].to_numpy() - words.text_offsets[:-1])[passage_ids]
    doc_offsets = {"start": start + shift, "end": end + shift}
    return (
        take_keys(block, passage_ids)
        | doc_offsets
        | {"anchor": block["anchor"].take(passage_ids)}
    )
