import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tablewatch.llm import packing, queries
from tablewatch.llm.byte_bpe import ByteBpe
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    count_plan_nodes_reading,
    read_text_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'s",
    "'ll",
    "a",
    "é",
    "à",
    "12",
    "?!",
    "😀",
]


@pytest.fixture(scope="module")
def path() -> str:
    return queries.tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path) -> ByteBpe:
    return ByteBpe(path)


def expected_pieces(rows, tokenize, capacity) -> Counter:
    tokenized = [(doc_id, [*tokenize(text), 1]) for doc_id, text in rows]
    return Counter(
        (
            doc_id,
            start,
            len(ids),
            np.array(ids[start : start + capacity], "<u4").tobytes(),
        )
        for doc_id, ids in tokenized
        for start in range(0, len(ids), capacity)
    )


def get_validated_sequence_lengths(pieces, capacity) -> list[int]:
    """Return each sequence's token count, asserting that ids and offsets are contiguous and lengths fit capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encodes_very_long_words_and_whitespace_runs(encoder, ids_of):
    texts = ["a " + "ab" * 100_000 + " b", " " * 300_000 + "x", "é " * 5000]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(queries.tokenizer_path("word_bpe_49k.json"))


def test_shortest_pack_first_uses_worst_fit_not_best_fit():
    patterns = packing.shortest_pack_first({8: 2, 6: 3, 2: 4}, 10)
    assert {(pattern.lengths, pattern.packs) for pattern in patterns} == {
        ((8,), 2),
        ((6, 2), 2),
        ((6, 2, 2), 1),
    }


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_patterns_cover_histogram_and_pattern_count_is_bounded(histogram):
    patterns = packing.shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.lengths) == pattern.used <= 32
        for length in pattern.lengths:
            packed_counts[length] += pattern.packs
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_edge_case_rows_round_trip_through_padded_sequences(spark, path, ids_of):
    rows = [
        *edge_case_rows(random_text(1, 70)),
        *((doc_id, "same length") for doc_id in range(300)),
    ]
    packed_df = packing.place(
        packing.tokenize_and_split(documents(spark, rows), path, 1, 64), 64
    )
    pieces = packed_df.collect()
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, p.ids) for p in pieces
    ) == expected_pieces(rows, ids_of, 64)
    sequence_lengths = get_validated_sequence_lengths(pieces, 64)

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, -1, 64).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.input_ids[piece.offset :][: piece.length]
            == np.frombuffer(piece.ids, "<u4").tolist()
        )
        assert (
            piece.offset,
            piece.doc_id,
            piece.start,
            piece.length,
        ) in sequence.pieces
    assert all(
        sequences[i].input_ids[length:] == [-1] * (64 - length)
        for i, length in enumerate(sequence_lengths)
    )


def test_place_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = spark.range(5).selectExpr(
        "id AS doc_id", "0 AS start", "4 AS length", "'x' AS rank", "'y' AS offset"
    )
    packed = packing.place(pieces_df, 8).collect()
    assert get_validated_sequence_lengths(packed, 8) == [8, 8, 4] and {
        piece.rank for piece in packed
    } == {"x"}
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.place(pieces_df.withColumn("length", lit(9)), 8)


def test_pieces_are_shuffled_and_sorted_once(spark):
    pieces_df = spark.range(5).selectExpr(
        "id AS doc_id", "0 AS start", "id + 1 AS length"
    )
    node_counts = count_plan_nodes_reading(packing.place(pieces_df, 8), "piece")
    assert (node_counts["Exchange"], node_counts["Sort"]) == (1, 1)


def test_salts_only_skewed_lengths(spark):
    histogram = {1: 3200} | dict.fromkeys(range(2, 66), 100)
    pieces_df = spark.range(9600).selectExpr(
        "IF(id < 3200, 1, 2 + id % 64) AS length",
        "named_struct('doc_id', id, 'start', 0) AS piece",
    )
    groups = (
        packing._with_salt(pieces_df, histogram)
        .groupBy("length", "salt")
        .count()
        .collect()
    )
    num_salts = packing.SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert len(groups) <= num_salts + len(histogram)
    assert max(group["count"] for group in groups) < 1.25 * 9600 / num_salts


def test_empty_input_produces_no_pieces(spark, path):
    assert (
        packing.place(
            packing.tokenize_and_split(documents(spark, []), path, 1)
        ).collect()
        == []
    )


def test_query_packs_every_token_with_little_padding(spark, data_root, ids_of):
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    expected = expected_pieces(read_text_rows(data_root / "sf0.01"), ids_of, 2048)
    assert sorted(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == sorted((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    assert np.mean(get_validated_sequence_lengths(pieces, 2048)) > 0.99 * 2048
