import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewatch.llm import factors, queries, substrings
from tablewatch.llm.arrays import coverage_mask, counts_to_offsets
from tests.llm.support import (
    bag,
    documents,
    edge_case_rows,
    random_text,
    spaced_words,
    read_text_rows,
)


def find_repeated_positions(tokenized_docs: list[list], size: int) -> list[set[int]]:
    windows_by_doc = [
        [tuple(words[start : start + size]) for start in range(len(words) - size + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(size)
        }
        for windows in windows_by_doc
    ]


def brute_force_substring_dedup(rows, size: int):
    tokenized_docs = [spaced_words(text) for _, text in rows]
    for (doc_id, _), words, removed in zip(
        rows, tokenized_docs, find_repeated_positions(tokenized_docs, size)
    ):
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def test_finds_repeat_spanning_greedy_factor_boundary():
    ids = np.array([0, 1, 2, 3, 4, 0, 1, 2, 1, 2, 3, 4])
    offsets = np.array([0, 5, 8, 12])
    assert factors.greedy_factors(
        factors.longest_matches(ids, offsets), offsets
    ).tolist() == [0, 3, 5, 8]
    assert [bounds.tolist() for bounds in factors.long_factors(ids, offsets, 4)] == [
        [1, 8],
        [5, 12],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=3, max_size=20), min_size=1, max_size=5
    ),
    st.integers(1, 6),
)
def test_long_factors_cover_exactly_the_repeated_windows(passages, size):
    ids = np.concatenate(passages)
    offsets = counts_to_offsets(list(map(len, passages)))
    expected = {
        offset + pos
        for offset, positions in zip(offsets, find_repeated_positions(passages, size))
        for pos in positions
    }
    assert (
        set(
            np.flatnonzero(
                coverage_mask(len(ids), *factors.long_factors(ids, offsets, size))
            )
        )
        == expected
    )


def test_dedup_handles_edge_cases_and_min_span_length(spark):
    min_length_span = random_text(1, 35)
    too_short_span = random_text(2, 34)
    intra_doc_span = random_text(3, 40)
    rows = [
        (1, f"a {min_length_span} b {too_short_span} c"),
        (2, f"d {too_short_span} e\n\n" + min_length_span.replace(" ", "\t ")),
        (3, min_length_span.upper()),
        (4, f"{intra_doc_span} between {intra_doc_span}"),
        (5, "la " * 35),
        (6, "ha " * 36),
        (7, "tick tock " * 3000),
        *edge_case_rows(random_text(4, 80)),
    ]
    assert bag(substrings.remove_duplicate_spans(documents(spark, rows))) == bag(
        brute_force_substring_dedup(rows, 35)
    )


@pytest.mark.parametrize(("size", "vocabulary"), [(4, 14), (12, 2)])
def test_finds_all_repeats_with_sharded_anchors(
    spark, monkeypatch, nothing_is_small, size, vocabulary
):
    monkeypatch.setattr(substrings, "PASSAGES_PER_SHARE", 3)
    monkeypatch.setattr(substrings, "BLOCK_PASSAGES", 5)
    rng = random.Random(size)
    rows = [
        (doc_id, random_text(doc_id, rng.randrange(60), vocabulary))
        for doc_id in range(100)
    ]
    rows += [(1000 + i, random_text(-1, 30)) for i in range(50)]
    assert bag(substrings.remove_duplicate_spans(documents(spark, rows), size)) == bag(
        brute_force_substring_dedup(rows, size)
    )


def test_spans_are_maximal(spark):
    rows = [(1, f"x y {random_text(1, 500)} z"), (2, random_text(1, 500))]
    spans_df = substrings.find_duplicate_spans(documents(spark, rows)).select(
        "doc_id", "start", "end"
    )
    assert bag(spans_df) == bag([(1, 2, 502), (2, 0, 500)])


def test_empty_table(spark):
    assert substrings.remove_duplicate_spans(documents(spark, [])).collect() == []


def test_repeated_passage_report_matches_brute_force(spark, data_root):
    expected = brute_force_substring_dedup(read_text_rows(data_root / "sf0.01"), 35)
    assert bag(
        queries.repeated_passage_report(spark, str(data_root / "sf0.01"))
    ) == bag(
        (*id_and_counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *id_and_counts, deduped_text in expected
    )
