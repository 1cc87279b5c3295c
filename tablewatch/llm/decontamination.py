"""Find benchmark passages in a training corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items both keep only the smallest k-gram hash of every sliding window. A shared window has the
same smallest hash on both sides, so joining these fingerprints misses none. Each hit is then extended to the windows
around it, and those are compared with the benchmark's word for word.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z in lower case.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    sort_array,
    struct,
)

from tablewatch.frames import (
    checkpoint,
    checkpoint_with,
    join_lookup,
    checkpoint_and_measure,
)
from tablewatch.llm.arrays import (
    coverage_mask,
    segment_ids,
    concat_ranges,
    run_starts,
    sliding_min,
)
from tablewatch.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Columns,
    join_findings,
    select_keyed_texts,
    take_keys,
    map_texts,
    merge_spans,
    wrap_rows,
)
from tablewatch.llm.words import ALPHANUMERIC, Words, gram_hashes

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def find_shared_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The stretches of each document that are covered by windows of each item (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all of a shorter item. Returns the document's key and
    ``n_words``, ``item_id`` as text, and ``start`` and ``end`` in words from 0. Repeated documents and items count
    once. Items without words match nothing; one without an id matches under a null id.
    """
    windows, found = checkpoint_with(
        _item_windows(benchmark, window).distinct(), widths=collect_set("width")
    )
    fingerprints = checkpoint_and_measure(
        windows.rows.groupBy("fingerprint").agg(collect_set("width").alias("widths"))
    )
    texts = select_keyed_texts(docs)
    guarantees = sorted(
        {_guarantee_threshold(width, window) for width in found["widths"] or [window]}
    )
    hits = join_lookup(_fingerprints(texts, guarantees), fingerprints, ["fingerprint"])
    hits = hits.select(*DOC_KEY, "first", "last", explode("widths").alias("width"))
    hits = hits.groupBy(*DOC_KEY).agg(
        collect_set(struct("width", "first", "last")).alias("hits")
    )
    confirmed = join_lookup(
        _expand_hits_to_windows(join_findings(texts, hits, "inner")),
        windows.select("phrase", "item_id"),
        ["phrase"],
    )
    return merge_spans(confirmed, [*DOC_KEY, "n_words", "item_id"])


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` found in it, and ``contaminated``.

    A word is hit if it lies in a shared span. A document is contaminated if any words are hit, and at least
    ``percent`` of them. A null or empty text has no words and is clean, as is everything under an empty benchmark.
    Repeated rows and null ids get a row each, other columns are ignored, and an empty table gives no rows.
    """

    def count(batch: pa.RecordBatch) -> Columns:
        return {name: batch[name] for name in DOC_KEY} | {
            "n_words": Words.split(batch["text"], ALPHANUMERIC).counts
        }

    sizes = map_texts(
        select_keyed_texts(docs), count, f"{DOC_KEY_SCHEMA}, n_words long"
    )
    totals = join_findings(
        sizes,
        _aggregate_spans(find_shared_spans(docs, benchmark, window)).drop("n_words"),
    ).fillna({"n_hit": 0})
    items = coalesce("item_ids", array()).alias("item_ids")
    return totals.select(
        "doc_id",
        "n_words",
        "n_hit",
        items,
        _is_contaminated(percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """The rows, unchanged, that ``contamination`` finds clean."""
    found = _aggregate_spans(find_shared_spans(docs, benchmark, window)).where(
        _is_contaminated(percent)
    )
    return (
        join_findings(wrap_rows(docs), found.select(*DOC_KEY, "n_hit"))
        .where("n_hit IS NULL")
        .select("row.*")
    )


def winnow(words: Words, hashes: np.ndarray, guarantee: int) -> tuple[np.ndarray, ...]:
    """Fingerprints of which any two texts that share ``guarantee`` consecutive words have one in common.

    Returns each one's text, its value, and the first and last start of the windows that chose it.
    """
    text, start = words.windows(guarantee)
    smallest = _min_gram_hashes(hashes, guarantee)[start]
    is_first = run_starts(text, smallest)
    start -= words.text_offsets[text]
    return (
        text[is_first],
        smallest[is_first],
        start[is_first],
        start[np.roll(is_first, -1)],
    )


def _min_gram_hashes(hashes: np.ndarray, guarantee: int) -> np.ndarray:
    """Grams of half a window are long enough to be rare, and leave the other half to thin them out."""
    gram = guarantee // 2 + 1
    return sliding_min(gram_hashes(hashes, gram), guarantee - gram + 1).view(np.int64)


def _guarantee_threshold(width: int, window: int) -> int:
    """Short items need denser fingerprints. Rounding down to powers of two keeps the densities few."""
    return window if width == window else 1 << (int(width).bit_length() - 1)


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every window of every item, with the fingerprint of its opening words."""

    def cut(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], ALPHANUMERIC)
        widths = np.clip(words.counts, 1, window)
        counts = words.counts - widths + 1
        item = segment_ids(counts)
        start = concat_ranges(words.text_offsets[:-1], counts)
        width = widths[item]
        hashes = words.hashes()
        fingerprint = np.zeros(len(start), np.int64)
        for size in np.unique(width):
            fingerprint[width == size] = _min_gram_hashes(
                hashes, _guarantee_threshold(size, window)
            )[start[width == size]]
        phrase = words.phrases(start, start + width)
        return {
            "item_id": batch["item_id"].take(item),
            "width": width,
            "fingerprint": fingerprint,
            "phrase": phrase,
        }

    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).where("text IS NOT NULL")
    return map_texts(
        items, cut, "item_id string, width int, fingerprint long, phrase string"
    )


def _fingerprints(texts: DataFrame, guarantees: list[int]) -> DataFrame:
    def choose(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], ALPHANUMERIC)
        hashes = words.hashes()
        text, value, first, last = map(
            np.concatenate, zip(*(winnow(words, hashes, size) for size in guarantees))
        )
        return take_keys(batch, text) | {
            "fingerprint": value,
            "first": first,
            "last": last,
        }

    # Filling nulls that never occur tells the planner that the join can use a table of plain longs.
    return map_texts(
        texts, choose, f"{DOC_KEY_SCHEMA}, fingerprint long, first int, last int"
    ).fillna({"fingerprint": 0})


def _expand_hits_to_windows(hit_texts: DataFrame) -> DataFrame:
    """The words of every window around a hit."""

    def extend(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], ALPHANUMERIC)
        hit_text = pc.list_parent_indices(batch["hits"]).to_numpy()
        widths, first, last = (
            field.to_numpy() for field in batch["hits"].flatten().flatten()
        )
        first = first + words.text_offsets[hit_text]
        last = last + words.text_offsets[hit_text]
        found = []
        for width in np.unique(widths):
            text, start = words.windows(width)
            wanted = coverage_mask(
                len(words), first[widths == width], last[widths == width] + 1
            )[start]
            found.append((text[wanted], start[wanted], start[wanted] + width))
        text, start, end = map(np.concatenate, zip(*found))
        places = {
            "start": start - words.text_offsets[text],
            "end": end - words.text_offsets[text],
        }
        return (
            take_keys(batch, text)
            | places
            | {"n_words": words.counts[text], "phrase": words.phrases(start, end)}
        )

    return map_texts(
        hit_texts,
        extend,
        f"{DOC_KEY_SCHEMA}, n_words long, start long, end long, phrase string",
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    spans = checkpoint(spans)
    items = spans.groupBy(*DOC_KEY, "n_words").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hit = (
        merge_spans(spans)
        .groupBy(*DOC_KEY)
        .agg(F.sum(col("end") - col("start")).alias("n_hit"))
    )
    return join_findings(items, hit, "inner")


def _is_contaminated(percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words"))
