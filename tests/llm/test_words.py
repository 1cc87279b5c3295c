import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewatch.llm import words
from tablewatch.llm.arrays import sliding_min
from tests.llm.support import ascii_lower, plain_words, spaced_words

TEXTS = st.lists(
    st.text("aAbZ0 \t\n\x0b\x00.é😀_", max_size=40) | st.text(max_size=20),
    min_size=1,
    max_size=6,
)
TOKENIZATION_CASES = [
    (words.VERBATIM, spaced_words),
    (words.LOWER_CASE, lambda text: spaced_words(ascii_lower(text))),
    (words.ALPHANUMERIC, plain_words),
]


@pytest.mark.parametrize(
    ("rule", "split"),
    TOKENIZATION_CASES,
    ids=["verbatim", "lower case", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_ids_and_hashes_match_regex_tokenizer(rule, split, texts):
    actual = words.Words.split(pa.array(["sliced off", *texts])[1:], rule)
    expected = [split(text) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    joined = actual.phrases(
        actual.text_offsets[:-1], actual.text_offsets[1:]
    ).to_pylist()
    assert joined == [" ".join(doc_words).encode() for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    for word_keys in (actual.ids().tolist(), actual.hashes().tolist()):
        assert (
            len(set(zip(all_words, word_keys, strict=True)))
            == len(set(all_words))
            == len(set(word_keys))
        )


def test_hash_covers_whole_word_and_is_batch_independent():
    variants = [
        "ab" * 500,
        "ab" * 499 + "ba",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a",
        "a\x00",
    ]
    batch_hashes = (
        words.Words.split(pa.array([" ".join(variants)]), words.VERBATIM)
        .hashes()
        .tolist()
    )
    individual_hashes = [
        words.Words.split(pa.array([word]), words.VERBATIM).hashes()[0]
        for word in variants
    ]
    assert batch_hashes == individual_hashes and len(set(batch_hashes)) == len(variants)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_min(np.array(values, int), width).tolist() == expected
