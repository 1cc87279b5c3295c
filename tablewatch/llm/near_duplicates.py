"""Group near-duplicate documents by their word shingle sets, using MinHash and an LSH forest.

1. Deduplicate documents with identical sets, so later stages process only one representative.
2. Generate candidate pairs from the forest. Pairs with similar signatures are connected into candidate clusters (the
   ``family`` column).
3. Compare each member's full set with those of its nearest neighbour and its cluster centre. This connects a cluster of
   close duplicates with two comparisons per document, regardless of cluster size.
4. Compare members that are still outside their cluster's largest component with the rest of the cluster, in tiles of
   bounded size, so no edge within a cluster is missed. A tile emits only edges that merge components.
5. Two near-duplicates can end up in different clusters if less similar documents sort between them. Apply the same
   tiled comparison to every forest region that spans multiple clusters, excluding members that share too few shingles
   with other clusters to match. No edge between documents in the same region is missed, even in dense regions.

Text is split on ASCII whitespace, and A-Z is lowercased. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewatch.frames import checkpoint, join_lookup, checkpoint_and_measure
from tablewatch.llm import lsh_forest
from tablewatch.llm.arrays import to_binary_array, segment_ids
from tablewatch.llm.components import connected_components, local_connected_components
from tablewatch.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Columns,
    join_findings,
    select_keyed_texts,
    map_batches,
    map_texts,
    store,
    wrap_rows,
)
from tablewatch.llm.shingles import min_hashes, intersection_sizes, shingle_sets

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# Seven standard errors of the MinHash similarity estimate at the default threshold.
ESTIMATE_MARGIN = 0.2
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2**20


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return each document's key, ``n_rows``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if their Jaccard similarity is at least ``threshold_pct`` percent. ``component_id`` is the
    smallest id in the connected component, and that document is kept. A text with fewer than ``shingle_words`` words is
    one shingle; null or blank text has no shingles and is never linked.

    Groups are identified by document id, so rows with a null id are excluded. The ``n_rows`` rows that share an id are
    treated as one document: if their texts differ, the one with the smallest hash is used. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    signatures = store(_compute_signatures(texts, shingle_words), "signatures")
    by_digest = signatures.where("n_shingles > 0").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("doc_id").alias("first_copy"), count("*").alias("copies")
    )
    signatures = join_lookup(
        signatures,
        checkpoint_and_measure(digest_stats.where("copies > 1").drop("copies")),
        ["digest"],
        "left",
    )
    signatures = signatures.withColumn("component_id", coalesce("first_copy", "doc_id"))
    deduplicated = signatures.where("n_shingles > 0 AND doc_id = component_id")

    candidate_pairs = lsh_forest.find_candidate_pairs(
        deduplicated.select("doc_id", "signature")
    )
    likely_pairs = checkpoint(candidate_pairs).where(
        col("estimate") >= threshold_pct / 100 - ESTIMATE_MARGIN
    )
    clusters = connected_components(likely_pairs)
    members = _assign_candidate_clusters(likely_pairs, clusters).join(
        deduplicated.select(*DOC_KEY), "doc_id"
    )
    members = store(
        _with_shingle_sets(
            join_findings(texts, members, "inner"), "partners", shingle_words
        ),
        "shingle-sets",
    )
    cross_cluster = _find_cross_cluster_candidates(
        _map_to_roots(
            deduplicated.withColumn("family", col("doc_id")), clusters, "family"
        )
    )
    cross_cluster = store(
        _with_shingle_sets(
            join_findings(texts, cross_cluster, "inner"), "regions", shingle_words
        ),
        "region-sets",
    )

    initial_components = connected_components(
        _verify_candidate_pairs(members, threshold_pct)
    )
    members = _map_to_roots(
        members.withColumn("component_id", col("doc_id")), initial_components
    )
    cross_cluster = _map_to_roots(
        _filter_by_shingle_overlap(cross_cluster, threshold_pct).withColumn(
            "component_id", col("doc_id")
        ),
        initial_components,
    )
    cluster_edges = _find_cross_component_links(
        members, "family", "component_id", threshold_pct
    )
    region_edges = _find_cross_component_links(
        cross_cluster.withColumn("region", explode("regions")),
        "region",
        "family",
        threshold_pct,
    )
    merged_components = connected_components(cluster_edges.union(region_edges))
    groups = _map_to_roots(
        _map_to_roots(
            signatures.select(*DOC_KEY, "n_rows", "n_shingles", "component_id"),
            initial_components,
        ),
        merged_components,
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one unchanged row per group from ``find_duplicate_groups``, plus all rows with a null id."""
    groups = find_duplicate_groups(docs, shingle_words, threshold_pct)
    duplicates = checkpoint_and_measure(
        groups.where("NOT kept OR n_rows > 1").select(*DOC_KEY, "kept")
    )
    rows = wrap_rows(docs)
    unaffected = join_lookup(
        rows, duplicates.select("doc_id", "kept"), ["doc_id"], "left"
    ).where("kept IS NULL")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        join_findings(rows, duplicates.rows.where("kept"), "inner")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per id with the size, 128-bit digest and MinHash signature of its shingle set."""
    num_hashes = lsh_forest.SIGNATURE_LENGTH

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        return {name: batch[name] for name in DOC_KEY} | {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "signature": to_binary_array(
                min_hashes(shingles, offsets, num_hashes).ravel(),
                np.arange(len(offsets)) * num_hashes,
            ),
        }

    signatures = map_texts(
        texts,
        hash_batch,
        f"{DOC_KEY_SCHEMA}, n_shingles long, digest binary, signature binary",
    )
    representative = F.min(
        struct("text_hash", "n_shingles", "digest", "signature")
    ).alias("chosen")
    return (
        signatures.groupBy("doc_id")
        .agg(count("*").alias("n_rows"), representative)
        .select("doc_id", "n_rows", "chosen.*")
    )


def _assign_candidate_clusters(
    likely_pairs: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each paired document's cluster (``family``) and the ``partners`` to compare it with first."""
    directed_edges = likely_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)", "estimate"
    )
    members = directed_edges.groupBy("doc_id").agg(
        F.max(struct("estimate", "neighbour"))["neighbour"].alias("neighbour"),
        avg("estimate").alias("typicality"),
    )
    members = checkpoint(
        _map_to_roots(members.withColumn("family", col("doc_id")), clusters, "family")
    )
    centres = members.groupBy("family").agg(
        F.max(struct("typicality", "doc_id"))["doc_id"].alias("centre")
    )
    candidate_ids = array_except(array("neighbour", "centre"), array("doc_id"))
    return join_lookup(members, checkpoint_and_measure(centres), ["family"]).select(
        "doc_id", "family", candidate_ids.alias("partners")
    )


def _find_cross_cluster_candidates(signatures: DataFrame) -> DataFrame:
    """Return documents that share forest regions with another cluster, with their ``family`` and those ``regions``."""
    leaves = signatures.select(
        *DOC_KEY,
        "family",
        explode(lsh_forest.min_depth_region_hashes(col("signature"))).alias("region"),
    )
    regions = leaves.groupBy("region").agg(
        (F.min("family") < F.max("family")).alias("is_mixed")
    )
    leaves = join_lookup(
        leaves,
        checkpoint_and_measure(regions.where("is_mixed").select("region")),
        ["region"],
    )
    return leaves.groupBy(*DOC_KEY, "family").agg(
        collect_list("region").alias("regions")
    )


def _filter_by_shingle_overlap(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep members that share at least ``threshold_pct`` percent of their shingles with other clusters.

    This is a necessary condition for a cross-cluster match, and it prunes pages that share only a template in linear
    time. Members are hash-partitioned into blocks of bounded size. Each block emits its distinct shingles once,
    regardless of how many near-duplicates contain them, and is cogrouped with those that occur in multiple clusters.
    """

    def deduplicate_shingles(block: pa.Table) -> pa.Table:
        shingles, row_indices = _flatten_shingles(block)
        occurrences = pa.table(
            {"shingle": shingles}
            | {name: block[name].take(row_indices) for name in ("block", "family")}
        )
        return occurrences.group_by(["block", "shingle"], use_threads=False).aggregate(
            [("family", "min"), ("family", "max")]
        )

    def filter_block(block: pa.Table, shared: pa.Table) -> pa.Table:
        shingles, row_indices = _flatten_shingles(block)
        counts = np.bincount(
            row_indices[np.isin(shingles, shared["shingle"].to_numpy())],
            minlength=block.num_rows,
        )
        return block.select(["doc_id"]).filter(
            100 * counts >= threshold_pct * block["n_shingles"].to_numpy()
        )

    num_blocks = members.agg(_block_count(_group_weight())).first()[0] or 1
    partitioned = members.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    blocks = partitioned.select(
        "block", "doc_id", "family", "n_shingles", "shingles"
    ).groupBy("block")
    block_shingles = blocks.applyInArrow(
        deduplicate_shingles,
        "block long, shingle long, family_min long, family_max long",
    )
    shingle_window = Window.partitionBy("shingle")
    is_shared = F.min("family_min").over(shingle_window) < F.max("family_max").over(
        shingle_window
    )
    shared = (
        block_shingles.select("block", "shingle", is_shared.alias("is_shared"))
        .where("is_shared")
        .drop("is_shared")
    )
    eligible_ids = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        filter_block, "doc_id long"
    )
    return join_lookup(members, checkpoint_and_measure(eligible_ids), ["doc_id"])


def _with_shingle_sets(
    members: DataFrame, listed: str, shingle_words: int
) -> DataFrame:
    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        passthrough = {name: batch[name] for name in ("doc_id", "family", listed)}
        return passthrough | {
            "n_shingles": np.diff(offsets),
            "shingles": to_binary_array(shingles, offsets),
        }

    schema = f"doc_id long, family long, {listed} array<long>, n_shingles long, shingles binary"
    return map_texts(members, compute_shingles, schema)


def _verify_candidate_pairs(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return pairs that meet the Jaccard threshold. AQE splits the skewed join on a large cluster's centre."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(map(_unpack_shingles, left), map(_unpack_shingles, right))
        sizes = (
            (np.intersect1d(a, b, assume_unique=True).size, a.size + b.size)
            for a, b in pairs
        )
        return pa.array(
            [
                _meets_jaccard_threshold(overlap, total, threshold_pct)
                for overlap, total in sizes
            ],
            pa.bool_(),
        )

    left_df = members.select(
        col("doc_id").alias("a"), explode("partners").alias("b"), "shingles"
    )
    right_df = members.select(col("doc_id").alias("b"), col("shingles").alias("theirs"))
    return (
        left_df.join(right_df, "b")
        .where(is_similar("shingles", "theirs"))
        .select("a", "b")
    )


def _find_cross_component_links(
    members: DataFrame, group: str, subgroup: str, threshold_pct: int
) -> DataFrame:
    """Find edges between the components of each ``group``, skipping pairs within its largest ``subgroup``."""
    subgroup_weights = members.groupBy(group, subgroup).agg(
        _group_weight().alias("weight")
    )
    group_stats = subgroup_weights.groupBy(group).agg(
        F.max(struct("weight", subgroup))[subgroup].alias("largest"),
        _block_count(F.max("weight")).alias("inner_blocks"),
        _block_count(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
    )
    candidates = join_lookup(
        members, checkpoint_and_measure(group_stats.where("outer_blocks > 0")), [group]
    )
    is_inner = col(subgroup) == col("largest")
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    block = when(is_inner, n_outer + pmod(xxhash64("doc_id"), n_inner)).otherwise(
        pmod(xxhash64("doc_id"), n_outer)
    )
    other_block = explode(
        sequence(lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1)
    )
    tiles = candidates.select(
        group,
        "component_id",
        "shingles",
        block.alias("block"),
        other_block.alias("opposite"),
    )
    tiles = tiles.withColumns(
        {"low": least("block", "opposite"), "high": greatest("block", "opposite")}
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = list(map(_unpack_shingles, tile["shingles"]))
        block_ids = tile["block"].to_numpy()
        rows, columns = (
            np.flatnonzero(block_ids == tile[side].to_numpy())
            for side in ("low", "high")
        )
        sizes = np.array([shingle_set.size for shingle_set in sets])
        component_ids = tile["component_id"].to_numpy()
        is_match = _meets_jaccard_threshold(
            intersection_sizes(sets, rows, columns),
            sizes[rows, None] + sizes[columns],
            threshold_pct,
        )
        row, column = np.nonzero(is_match)
        return pa.table(
            list(
                local_connected_components(
                    component_ids[rows[row]], component_ids[columns[column]]
                )
            ),
            ["a", "b"],
        )

    return tiles.groupBy(group, "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _map_to_roots(
    rows: DataFrame, components: DataFrame, name: str = "component_id"
) -> DataFrame:
    """Replace each id in column ``name`` with its component root, if it has one."""
    joined = join_lookup(
        rows,
        checkpoint_and_measure(components.withColumnRenamed("node", name)),
        [name],
        "left",
    )
    return joined.withColumn(name, coalesce("root", name)).drop("root")


def _group_weight() -> Column:
    """Sum a group's shingle counts for block sizing, counting each document as at least its share of a block."""
    return F.sum(greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)))


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_SHINGLES)


def _flatten_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated shingle sets and the row index of each shingle."""
    shingles = np.concatenate(list(map(_unpack_shingles, block["shingles"])))
    return shingles.view(np.int64), segment_ids(block["n_shingles"].to_numpy())


def _unpack_shingles(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint64)


def _meets_jaccard_threshold(intersection_size, total, threshold_pct: int):
    """Return whether two sets meet the Jaccard threshold, where ``total`` is the sum of their sizes."""
    return 100 * intersection_size >= threshold_pct * (total - intersection_size)
