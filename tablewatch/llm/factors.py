"""Greedy relative Lempel-Ziv (RLZ) factorization of the passages in a reference block against each other."""

import numpy as np

from tablewatch.llm.arrays import segment_ids, run_starts


def longest_matches(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each word, the length of the longest sequence starting there that also occurs elsewhere in the block.

    Builds a suffix array by prefix doubling. A suffix's longest common prefix (LCP) is with one of the two adjacent
    suffixes. Each passage ends with a unique sentinel, so matches never cross passage boundaries.
    """
    lengths = np.diff(offsets)
    ranks = [
        np.insert(
            word_ids.astype(np.int64),
            offsets[1:],
            len(word_ids) + np.arange(len(lengths)),
        )
    ]
    size = len(ranks[0])
    for level in range(int(lengths.max()).bit_length()):
        rank_pairs = ranks[-1] * size + np.roll(ranks[-1], -(1 << level))
        suffix_array = np.argsort(rank_pairs)
        ranks.append(np.empty(size, np.int64))
        ranks[-1][suffix_array] = np.cumsum(run_starts(rank_pairs[suffix_array])) - 1
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) << level
    match_lengths = np.empty(size, np.int64)
    match_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return match_lengths[np.arange(len(word_ids)) + segment_ids(lengths)]


def greedy_factors(match_lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the factor start positions of a greedy parse that takes the longest match, or one literal word if none."""
    is_start = np.zeros(len(match_lengths), bool)
    position, end = offsets[:-1], offsets[1:]
    while len(position):
        is_start[position] = True
        position = position + np.maximum(match_lengths[position], 1)
        position, end = position[position < end], end[position < end]
    return np.flatnonzero(is_start)


def long_factors(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of repeated spans that together cover every repeated sequence of ``min_length`` words.

    A greedy parse can split such a sequence, so matches that cross a factor boundary are also checked.
    """
    match_lengths = longest_matches(word_ids, offsets)
    factor_starts = greedy_factors(match_lengths, offsets)
    factor_ends = np.append(factor_starts[1:], len(word_ids))
    is_candidate = (
        np.repeat(factor_ends, factor_ends - factor_starts) - np.arange(len(word_ids))
        < min_length
    )
    is_candidate[factor_starts] = True
    starts = np.flatnonzero(is_candidate & (match_lengths >= min_length))
    return starts, starts + match_lengths[starts]
