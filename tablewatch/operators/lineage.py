"""Table lineage traversal for downstream impact analysis and upstream root cause analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    xxhash64,
)

from tablewatch.frames import (
    Measured,
    checkpoint,
    checkpoint_with,
    join_lookup,
    checkpoint_and_measure,
    union_all,
)
from tablewatch.functions.clock import utc_day
from tablewatch.sources.warehouse import TABLE_KEY


def lineage_edges(lineage: DataFrame) -> DataFrame:
    """Return the distinct edges from a ``source`` table to a ``target`` built from it, both as table key structs."""
    with_source = lineage.dropna(subset=["source_dataset", "source_table"])
    edges = with_source.select(
        _table_struct("source_dataset", "source_table").alias("source"),
        _table_struct(*TABLE_KEY).alias("target"),
    )
    return edges.where(col("source") != col("target")).distinct()


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find every ``node`` reachable from each ``origin`` along ``source`` to ``target`` edges, with minimum ``hops``.

    Each origin reaches itself in 0 hops. A node with a single source can only be reached through it, so the search
    visits only junctions: the origins and nodes with multiple sources. It takes one iteration per junction on a path,
    regardless of the length of the chains between them, and the remaining nodes are added at the end.
    """
    # Cast to a common type: Spark cannot plan a union of checkpoints whose struct fields differ in nullability.
    node_type = edges.schema.toNullable()["source"].dataType
    hops = col("hops")
    edges = checkpoint(
        edges.select(
            col("source").cast(node_type), col("target").cast(node_type)
        ).distinct()
    )
    initial_paths = checkpoint(
        origins.select(col("origin").cast(node_type))
    ).selectExpr("origin", "origin AS node", "0 AS hops")
    shortcuts = _build_junction_shortcuts(initial_paths, edges)
    inbound_edges = edges.join(
        shortcuts.rows.where("length = 0").select(col("node").alias("target")), "target"
    )
    outbound_paths = shortcuts.select(
        col("next").alias("source"), "node", (col("length") + 1).alias("length")
    )
    junction_edges = join_lookup(inbound_edges, outbound_paths, ["source"]).groupBy(
        "node", col("target").alias("next")
    )
    junction_edges = checkpoint_and_measure(
        junction_edges.agg(F.min("length").alias("length"))
    )

    frontiers = [initial_paths]
    while True:
        active_origins = frontiers[-1].select("origin").distinct()
        visited = (
            union_all(frontiers)
            .join(active_origins, "origin", "left_semi")
            .withColumnRenamed("hops", "known")
        )
        grouped_paths = union_all(
            [_extend_paths(frontiers[-1], junction_edges), visited]
        ).groupBy("origin", "node")
        shortest = grouped_paths.agg(
            F.min(hops).alias("hops"), F.min("known").alias("known")
        )
        improved = checkpoint_and_measure(
            shortest.where(col("known").isNull() | (hops < col("known"))).drop("known")
        )
        if not improved.count:
            return _extend_paths(
                union_all(frontiers)
                .groupBy("origin", "node")
                .agg(F.min(hops).alias("hops")),
                shortcuts,
            )
        frontiers.append(improved.rows)


def downstream_impact(schema_changes: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return the direct and transitive downstream tables of each table that ever had a column removed."""
    removed = schema_changes.where(col("change_kind") == "removed")
    removed_counts = removed.groupBy(_table_struct(*TABLE_KEY).alias("origin")).agg(
        count_distinct("column_name").alias("removed_columns")
    )
    origins = checkpoint_and_measure(removed_counts)
    affected = find_reachable_nodes(origins.rows, lineage_edges(lineage)).where(
        col("hops") > 0
    )
    return join_lookup(affected, origins, ["origin"]).select(
        col("origin.dataset").alias("origin_dataset"),
        col("origin.table_name").alias("origin_table"),
        "removed_columns",
        "node.*",
        "hops",
    )


def root_causes(log: DataFrame, lineage: DataFrame) -> DataFrame:
    """Find the nearest root cause among same-day upstream failures for each table and day with a critical record."""
    critical = log.where(col("critical_count") > 0)
    failures = checkpoint(
        critical.select(
            utc_day("created_at").alias("dt"), _table_struct(*TABLE_KEY).alias("table")
        ).distinct()
    )

    # Collect each table's failure days into an array, so an edge joins to each endpoint once instead of once per day.
    failure_days = checkpoint_and_measure(
        failures.groupBy("table").agg(collect_list("dt").alias("days"))
    )
    table_edges = lineage_edges(lineage)
    for side in ("source", "target"):
        table_edges = join_lookup(
            table_edges,
            failure_days.select(
                col("table").alias(side), col("days").alias(f"{side}_days")
            ),
            [side],
        )
    daily_edges = table_edges.withColumn(
        "dt", explode(array_intersect("source_days", "target_days"))
    )
    edges = checkpoint(
        daily_edges.select(
            *(
                struct("dt", col(side).alias("table")).alias(side)
                for side in ("source", "target")
            )
        )
    )

    nodes = failures.select(struct("dt", "table").alias("node"))
    roots = nodes.join(
        edges.select(col("target").alias("node")).distinct(), "node", "left_anti"
    ).toDF("origin")
    nearest_roots = (
        find_reachable_nodes(roots, edges)
        .groupBy("node")
        .agg(
            count("*").alias("root_count"),
            F.min(struct("hops", "origin.table")).alias("root"),
        )
    )
    return nodes.join(nearest_roots, "node", "left").select(
        "node.dt",
        "node.table.*",
        coalesce("root_count", lit(0)).alias("root_count"),
        col("root.table.dataset").alias("root_dataset"),
        col("root.table.table_name").alias("root_table"),
        "root.hops",
    )


def _build_junction_shortcuts(initial_paths: DataFrame, edges: DataFrame) -> Measured:
    """Build shortcut edges from each junction ``node`` to itself and to every ``next`` reachable only through it.

    Uses pointer jumping: each node points to its single source, and the pointers double in length until they reach a
    junction. Nodes whose pointers never reach one are unreachable.
    """
    inbound_edges = edges.select(
        col("target").alias("next"), col("source").alias("node")
    )
    nodes = union_all(
        [inbound_edges, initial_paths.select(col("node").alias("next"), "hops")]
    ).groupBy("next")
    pointers = nodes.agg(
        F.min("node").alias("node"),
        ((count("*") > 1) | (count("hops") > 0)).alias("done"),
    )
    pointers = pointers.selectExpr(
        "next", "IF(done, next, node) AS node", "IF(done, 0, 1) AS length", "done"
    )
    previous_done_count = None
    while True:
        checkpointed, metrics = checkpoint_with(pointers, finished=count_if("done"))
        if metrics["finished"] in (previous_done_count, checkpointed.count):
            return checkpointed.where(col("done")).select("node", "next", "length")
        previous_done_count = metrics["finished"]
        parents = checkpointed.select(
            col("next").alias("node"), struct("node", "length", "done").alias("onward")
        )
        doubled = join_lookup(checkpointed.rows.where("NOT done"), parents, ["node"])
        doubled = doubled.selectExpr(
            "next", "onward.node", "length + onward.length AS length", "onward.done"
        )
        pointers = checkpointed.rows.where("done").unionByName(doubled)


def _extend_paths(paths: DataFrame, edges: Measured) -> DataFrame:
    """Extend each path along every outgoing edge of its last node."""
    # Spark sizes tasks by their input, so repartition to avoid skew when a few paths fan out at a high-degree node.
    repartitioned = paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, xxhash64("origin", "node")
    )
    return join_lookup(repartitioned, edges, ["node"]).selectExpr(
        "origin", "next AS node", "hops + length AS hops"
    )


def _table_struct(dataset_column: str, table_column: str) -> Column:
    return struct(
        col(dataset_column).alias("dataset"), col(table_column).alias("table_name")
    )
