"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by its own ``MAX_DEPTH`` MinHash values, so nearby documents share a long prefix. Leaves
are range-partitioned, so dense regions do not cause skew, and a document has fewer than ``2 * REGION_SIZE`` candidates
per tree regardless of how many near-duplicates it has. Candidates therefore include only the most likely pairs;
``min_depth_region_hashes`` covers every pair that shares a prefix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, posexplode, substring, xxhash64

from tablewatch.llm.arrays import to_flat_bytes, sliding_min
from tablewatch.llm.corpus import Columns, map_batches

# Two sets with similarity 0.8 have a 3e-6 probability of not sharing a MIN_DEPTH prefix in any tree.
NUM_TREES = 24
MAX_DEPTH = 8
MIN_DEPTH = 4
REGION_SIZE = 4
SIGNATURE_LENGTH = NUM_TREES * MAX_DEPTH


def find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return candidate pairs ``a`` < ``b`` with a similarity ``estimate``, given ``doc_id`` and ``signature`` rows."""
    paths = array(
        *(
            substring("signature", 2 * MAX_DEPTH * tree + 1, 2 * MAX_DEPTH)
            for tree in range(NUM_TREES)
        )
    )
    leaves = signatures.select(posexplode(paths).alias("tree", "path"), "doc_id")
    sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )
    pairs = map_batches(sorted_leaves, _find_neighbours, "a long, b long").distinct()

    @arrow_udf("double")
    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                _unpack_values(left, SIGNATURE_LENGTH)
                == _unpack_values(right, SIGNATURE_LENGTH)
            ).mean(axis=1)
        )

    for side in "ab":
        pairs = pairs.join(
            signatures.selectExpr(
                f"doc_id AS {side}", f"signature AS signature_{side}"
            ),
            side,
        )
    return pairs.select(
        "a", "b", estimate_similarity("signature_a", "signature_b").alias("estimate")
    )


def min_depth_region_hashes(signature: Column) -> Column:
    """Return one hash per tree, equal for all signatures that share a ``MIN_DEPTH`` prefix in that tree."""
    prefixes = (
        substring(signature, 2 * MAX_DEPTH * tree + 1, 2 * MIN_DEPTH)
        for tree in range(NUM_TREES)
    )
    return array(*(xxhash64(lit(tree), prefix) for tree, prefix in enumerate(prefixes)))


def find_neighbour_indices(prefix_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidate leaf pairs, given the common prefix length of each leaf and the next.

    A leaf's region is its shortest prefix, of length ``MIN_DEPTH`` or more, shared by at most ``REGION_SIZE`` leaves:
    shallow where the tree is sparse and deep where it is dense. A leaf is paired with the rest of its region, and with
    the next leaf if they share ``MIN_DEPTH`` values, which connects adjacent dense regions.
    """
    dense_depth = -sliding_min(
        -sliding_min(np.pad(prefix_lengths, REGION_SIZE), REGION_SIZE), REGION_SIZE + 1
    )
    region_depth = np.maximum(dense_depth + 1, MIN_DEPTH)
    starts = [np.flatnonzero(prefix_lengths >= MIN_DEPTH)]
    starts += [
        np.flatnonzero(sliding_min(prefix_lengths, gap) >= region_depth[:-gap])
        for gap in range(2, REGION_SIZE)
    ]
    return np.concatenate(starts), np.concatenate(
        [indices + gap for gap, indices in enumerate(starts, 1)]
    )


def _find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    previous_tail = []
    for batch in batches:
        leaves = pa.concat_batches([*previous_tail, batch])
        paths, tree, doc_id = (
            _unpack_values(leaves["path"], MAX_DEPTH),
            leaves["tree"].to_numpy(),
            leaves["doc_id"].to_numpy(),
        )
        prefix_lengths = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        ) * (tree[1:] == tree[:-1])
        left_ids, right_ids = (
            doc_id[indices] for indices in find_neighbour_indices(prefix_lengths)
        )
        yield {
            "a": np.minimum(left_ids, right_ids),
            "b": np.maximum(left_ids, right_ids),
        }
        previous_tail = [leaves.slice(max(leaves.num_rows - REGION_SIZE, 0))]


def _unpack_values(packed: pa.Array, width: int) -> np.ndarray:
    return to_flat_bytes(packed)[0].view(np.uint16).reshape(-1, width)
