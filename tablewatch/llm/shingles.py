"""Word shingle sets, stored as sorted 64-bit hashes, and their MinHash signatures."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablewatch.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from tablewatch.llm.words import LOWER_CASE, Words, gram_hashes, splitmix64_mix

DENSE_COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as a flat array with offsets.

    A non-empty text with fewer than ``size`` words yields a single shingle.
    """
    words = Words.split(texts, LOWER_CASE)
    starts = words.text_offsets[:-1] + np.arange(len(texts)) * (size - 1)
    padded = np.zeros(len(words) + len(texts) * (size - 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    shingles = gram_hashes(padded, size)[concat_ranges(starts, counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_starts(segment_ids(counts), shingles)
    return shingles[is_first], counts_to_offsets(is_first)[offsets]


def min_hashes(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature, keeping 16 bits per permutation. Empty sets get all-zero signatures."""
    hashes = (shingles >> 32).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    seeds = (
        splitmix64_mix(np.arange(1, num_permutations + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(num_permutations, 2)
    )
    signatures = np.zeros((len(offsets) - 1, num_permutations), np.uint16)
    starts = offsets[non_empty]
    for i, (multiplier, increment) in enumerate(seeds):
        permuted = hashes * (multiplier | 1)
        permuted += increment
        signatures[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return signatures


def intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in ``rows`` with every other set in ``columns``."""
    members = np.concatenate(sets)
    order = np.argsort(members)
    is_first = run_starts(members[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = segment_ids([len(shingle_set) for shingle_set in sets])[order][is_shared]
    member_ids = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(rows), len(columns)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(member_ids // DENSE_COLUMNS)), len(member_ids)]
    ):
        incidence = np.zeros(
            (len(sets), member_ids[end - 1] - member_ids[start] + 1), np.float32
        )
        incidence[set_ids[start:end], member_ids[start:end] - member_ids[start]] = 1
        counts += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return counts
