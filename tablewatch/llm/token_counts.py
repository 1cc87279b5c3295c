"""Count each document's tokens under a unigram tokenizer, without materializing the tokens.

The distinct pre-tokens in a batch of documents form a trie. The best segmentation score of a prefix does not depend on
what follows it, so it is computed once per trie node and shared by all pre-tokens with that prefix. Each terminal node
stores its token count, and a document's count is the sum over its pre-tokens. No shuffle is needed.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tablewatch.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    counts_to_offsets,
    concat_ranges,
)
from tablewatch.llm.corpus import BATCH_BYTES, Columns, select_keyed_texts, map_texts
from tablewatch.llm.words import SPACE

WORD_MARK = "▁"
PRETOKEN_BYTES = 1024
FALLBACK_PENALTY = 10.0

# A path's cost is packed into one integer: the negated score in millionths in the high bits, and the token count in
# the low bits. Sums are exact, and taking the minimum breaks ties between equally likely paths by fewest tokens.
_COUNT_BITS = 11
_SCORE_UNIT = 1e-6
_NO_PIECE_COST = 2**61
_DEAD, _ROOT = 0, 1


class UnigramVocabulary:
    """Pieces and their log probabilities, as a byte automaton. Out-of-vocabulary bytes get a low fallback score."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = dict(scores)
        self.fallback_score = min(scores.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): self.fallback_score for byte in range(256)}
        pieces |= {
            piece.replace(WORD_MARK, " ").encode(): score
            for piece, score in scores.items()
        }
        edges = {}
        costs = [_NO_PIECE_COST, _NO_PIECE_COST]
        for piece, score in pieces.items():
            state = _ROOT
            for byte in piece:
                state = edges.setdefault(state << 8 | byte, len(costs))
                if state == len(costs):
                    costs.append(_NO_PIECE_COST)
            costs[state] = (round(-score / _SCORE_UNIT) << _COUNT_BITS) + 1
        self._edges, self._targets = np.array(sorted(edges.items())).T.copy()
        self.costs = np.array(costs)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces of a SentencePiece model. The file is read on the driver.

        A unigram model's scores are used unchanged. A BPE model stores integer merge ranks instead, which are
        converted to probabilities using Zipf's law, so its token counts are estimates.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            total = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores)

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance every automaton state in each row by that row's next byte."""
        rows, columns = np.nonzero(states)
        edge_keys = states[rows, columns] << 8 | next_bytes[rows]
        edge_indices = np.minimum(
            np.searchsorted(self._edges, edge_keys), len(self._edges) - 1
        )
        next_states = np.full_like(states, _DEAD)
        next_states[rows, columns] = np.where(
            self._edges[edge_indices] == edge_keys, self._targets[edge_indices], _DEAD
        )
        return next_states


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pretokens``, and the ``n_tokens`` and ``log_prob`` of its best segmentation.

    As in SentencePiece, each text is prefixed with a space. A pre-token starts at each space, each line feed is its own
    pre-token, and runs longer than ``PRETOKEN_BYTES`` are split at that length on a character boundary. Ties between
    equally likely segmentations go to the one with the fewest tokens. A null or empty text yields zeros. Duplicate rows
    and rows with null ids are counted normally, other columns are ignored, and empty input returns no rows.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        pretokens, offsets = _pretokenize(batch["text"])
        encoded = pretokens.dictionary_encode()
        costs = _best_path_costs(encoded.dictionary, vocabulary)[
            encoded.indices.to_numpy()
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_pretokens": np.diff(offsets),
            "n_tokens": np.diff(
                counts_to_offsets(costs & (2**_COUNT_BITS - 1))[offsets]
            ),
            "log_prob": -np.diff(counts_to_offsets(costs >> _COUNT_BITS)[offsets])
            * _SCORE_UNIT,
        }

    schema = "doc_id long, n_pretokens long, n_tokens long, log_prob double"
    return map_texts(
        select_keyed_texts(docs).select("doc_id", "text"),
        count_batch,
        schema,
        BATCH_BYTES,
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, returning them in order as a flat array with per-text offsets."""
    texts = pc.replace_substring(texts.cast(pa.string()), WORD_MARK, " ")
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
    )
    is_boundary = np.append(data == SPACE, True)
    line_feeds = np.flatnonzero(data == ord("\n"))
    is_boundary[line_feeds] = is_boundary[line_feeds + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(boundaries) > PRETOKEN_BYTES)
    split_counts = (
        boundaries[oversized + 1] - boundaries[oversized] - 1
    ) // PRETOKEN_BYTES
    forced_splits = (
        np.repeat(boundaries[oversized], split_counts)
        + concat_ranges(1, split_counts) * PRETOKEN_BYTES
    )
    for _ in range(3):
        forced_splits -= data[forced_splits] >> 6 == 0b10
    boundaries = np.insert(
        boundaries, np.searchsorted(boundaries, forced_splits), forced_splits
    )
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _best_path_costs(pretokens: pa.Array, vocabulary: UnigramVocabulary) -> np.ndarray:
    """Compute the cost of each pre-token's Viterbi path, building and scoring the trie one level at a time.

    ``states`` and ``prefix_costs`` have one row per trie node and one column per partially matched piece. They hold the
    piece's automaton state and the best cost of the prefix preceding it, respectively.
    """
    data, offsets = to_flat_bytes(pretokens)
    final_costs = np.zeros(len(pretokens), np.int64)
    pending = np.arange(len(pretokens))
    node = np.zeros(len(pretokens), np.int64)
    position = offsets[:-1]
    best_costs = np.zeros(1, np.int64)
    states = np.zeros((1, 0), np.int64)
    prefix_costs = np.zeros((1, 0), np.int64)
    while len(pending):
        edges, node = np.unique(node << 8 | data[position], return_inverse=True)
        parent, is_active = edges >> 8, states.any(axis=0)
        prefix_costs = np.column_stack([best_costs, prefix_costs[:, is_active]])[parent]
        states = np.column_stack(
            [np.full(len(best_costs), _ROOT), states[:, is_active]]
        )[parent]
        states = vocabulary.advance(states, edges & 255)
        best_costs = (prefix_costs + vocabulary.costs[states]).min(axis=1)
        is_complete = position + 1 == offsets[pending + 1]
        final_costs[pending[is_complete]] = best_costs[node[is_complete]]
        pending = pending[~is_complete]
        node = node[~is_complete]
        position = position[~is_complete] + 1
    return final_costs
