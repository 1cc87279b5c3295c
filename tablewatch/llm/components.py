"""Distributed connected components for graphs that may not fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when, xxhash64

from tablewatch.frames import checkpoint, join_lookup, checkpoint_and_measure

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest id in its component.

    Each task first contracts about ``LINKS_PER_TASK`` edges into star graphs. Large-star and small-star steps (Kiveris
    et al., 2014) then merge the stars; the number of iterations grows logarithmically with component size.
    """
    measured = checkpoint_and_measure(edges.select("a", "b"))
    num_partitions = max(math.ceil(measured.count / LINKS_PER_TASK), 1)

    def contract_partition(partition: pa.Table) -> pa.Table:
        node, root = local_connected_components(
            partition["a"].to_numpy(), partition["b"].to_numpy()
        )
        return pa.table({"node": node, "root": root})

    partitions = measured.rows.withColumn(
        "part", pmod(xxhash64("a", "b"), lit(num_partitions))
    ).groupBy("part")
    stars = checkpoint(
        partitions.applyInArrow(contract_partition, "node long, root long")
    )
    while not _has_converged(stars):
        stars = _small_star(_large_star(stars))
    return stars


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``connected_components`` in memory for the edges of a single task."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parent] != nodes
    return nodes[is_non_root], nodes[parent][is_non_root]


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root also appears in the ``node`` column."""
    endpoints = stars.selectExpr("stack(2, node, 1, root, 0) AS (id, as_node)")
    counts = endpoints.groupBy("id").agg(
        F.sum("as_node").alias("as_node"), count("*").alias("in_all")
    )
    return counts.where("as_node > 0 AND in_all > 1").count() == 0


def _large_star(stars: DataFrame) -> DataFrame:
    """Reconnect each node to its root's smallest parent, if there is one."""
    min_parents = checkpoint_and_measure(
        stars.groupBy("node")
        .agg(F.min("root").alias("above"))
        .withColumnRenamed("node", "root")
    )
    joined = join_lookup(stars, min_parents, ["root"], "left")
    return checkpoint(
        joined.select("node", coalesce("above", "root").alias("root")).distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    with_min_root = join_lookup(
        stars,
        checkpoint_and_measure(
            stars.groupBy("node").agg(F.min("root").alias("lowest"))
        ),
        ["node"],
    )
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return checkpoint(
        with_min_root.select(
            child.alias("node"), col("lowest").alias("root")
        ).distinct()
    )
