"""Tokenize a batch of texts into flat arrays, so that tasks avoid a Python loop over words."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewatch.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


VERBATIM = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()),
    lower_case=True,
)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. ``data`` holds each word followed by one space. Words are indexed across the batch."""

    data: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize non-null texts using ``VERBATIM``, ``LOWER_CASE`` or ``ALPHANUMERIC``."""
        raw, offsets = to_flat_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        raw = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = raw != SPACE
        is_terminator = ~in_word & np.roll(in_word, 1)
        data = raw[in_word | is_terminator]
        byte_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data, byte_offsets, np.searchsorted(np.flatnonzero(is_terminator), offsets)
        )

    def __len__(self) -> int:
        return len(self.byte_offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return segment_ids(counts), concat_ranges(self.text_offsets[:-1], counts)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words of each half-open span, joined by single spaces."""
        raw = self.data.tobytes()
        byte_starts = self.byte_offsets[starts]
        byte_ends = np.maximum(self.byte_offsets[ends] - 1, byte_starts)
        return pa.array(
            [
                raw[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ],
            pa.binary(),
        )

    def where(self, mask: np.ndarray) -> "Words":
        """Filter words by a boolean mask, preserving text boundaries."""
        sizes = np.diff(self.byte_offsets)
        return Words(
            self.data[np.repeat(mask, sizes)],
            counts_to_offsets(sizes[mask]),
            counts_to_offsets(mask)[self.text_offsets],
        )

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as integer IDs, which are valid only within this batch."""
        return (
            to_binary_array(self.data, self.byte_offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, stable across batches."""
        sizes = np.diff(self.byte_offsets) - 1
        chunk_counts = (sizes + 7) >> 3
        word_indices = segment_ids(chunk_counts)
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        chunk_sizes = np.minimum(sizes[word_indices] - chunk_offsets, 8)
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        chunks = (
            uint64_view[self.byte_offsets[word_indices] + chunk_offsets]
            & _LOW_BYTES[chunk_sizes]
        )
        chunks += (chunk_offsets + chunk_sizes).view(np.uint64) * _ODD_MULTIPLIER
        return np.add.reduceat(
            splitmix64_mix(chunks), counts_to_offsets(chunk_counts)[:-1]
        )


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine every ``width`` consecutive word hashes into an n-gram hash."""
    ngrams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngrams *= _ODD_MULTIPLIER
        ngrams += hashes[offset : offset + len(ngrams)]
    return splitmix64_mix(ngrams)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
