"""Tests that skew-handling operators match naive implementations and that query plans have the expected shape."""

import json
import random
import re
from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, nullif, spark_partition_id

from tablewatch import frames
from tablewatch.frames import create_local_df
from tablewatch.operators import lineage, ordered, profile, suppression
from tablewatch.queries import audit_log as audit_queries
from tablewatch.queries import profiling, saved_profiles, shop, volumes
from tests.support import at, audit_log, plan, record, collect_sorted_tuples


@pytest.fixture(scope="module")
def events(spark):
    """Return events with dense, sparse and tied timestamps across a hot key, a null key and many rare keys."""
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot", None, f"k{n % 50}"]),
            at(seconds=rng.choice([0, 7, 900]) * (n % 300)),
            rng.randint(-9, 9),
        )
        for n in range(2000)
    ]
    return create_local_df(spark, rows, "id int, key string, time timestamp, x bigint")


def test_with_lag_matches_window_lag(events):
    expected_df = events.withColumn(
        "before", lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert collect_sorted_tuples(
        ordered.with_lag(events, ["key"], ["time", "id"], "before", col("id"))
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregate_matches_window_aggregate(events, aggregate):
    value = nullif(col("x") * col("id"), lit(0))
    expected_df = events.withColumn(
        "so_far", aggregate(value).over(Window.partitionBy("key").orderBy("time", "id"))
    )
    actual_df = ordered.with_running_aggregate(
        events, ["key"], ["time", "id"], aggregate, {"so_far": value}
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    df = spark.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 999) AS key", "timestamp_seconds(7) AS time"
    )
    slice_counts_df = df.groupBy(
        ordered.slice_number(df, ["key"], ["time", "id"])
    ).count()
    assert (
        slice_counts_df.count() < 600
        and slice_counts_df.agg(F.max("count")).first()[0] < 90_000 / 20
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, events, nothing_is_small, how):
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("k7", 4), ("unused", 5)],
        "key string, found int",
    )
    joined_df = frames.join_lookup(
        events, frames.checkpoint_and_measure(lookup_df), ["key"], how
    )
    assert "Broadcast" not in plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        frames.join_null_safe(events, lookup_df, ["key"], how)
    )


def test_salted_lookup_distributes_identical_rows_and_joins_int_to_bigint_keys(
    spark, nothing_is_small
):
    facts_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "INT(id DIV 6400) AS key"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = frames.join_lookup(
            facts_df, frames.checkpoint_and_measure(spark.range(9).toDF("key")), ["key"]
        )
        partition_sizes = Counter(
            collect_sorted_tuples(joined_df.select(spark_partition_id()))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        sum(partition_sizes.values()) == 6400
        and max(partition_sizes.values()) < 6400 / 3
    )


def test_measured_size_includes_nested_strings(spark):
    df = spark.range(10).selectExpr(
        "struct(repeat('x', 1000) AS a) AS s", "array(repeat('y', 1000)) AS b"
    )
    assert 20_000 < frames.checkpoint_and_measure(df).size < 21_000


def test_suppression_matches_reference_loop_for_rare_and_frequent_findings(spark):
    rng = random.Random(2)
    hours = {
        None: [rng.randrange(400) for _ in range(150)],
        "calm": [0, 71, 72, 143, 145, 400],
        "once": [5, 5],
    }
    records = [
        record(at(hours=hour), json.dumps([{"col": name}] * 2))
        for name in hours
        for hour in hours[name]
    ]
    expected = []
    for name, finding_hours in hours.items():
        notifications = []
        for time in sorted({at(hours=hour) for hour in finding_hours}):
            if notifications and time - notifications[-1][1] < timedelta(hours=72):
                notifications[-1][2] += 1
            else:
                notifications.append([name, time, 0])
        expected += map(tuple, notifications)
    actual_df = suppression.suppress_repeat_alerts(audit_log(spark, records))
    assert (
        collect_sorted_tuples(
            actual_df, "column_name", "notified_at", "suppressed_after"
        )
        == expected
    )


def test_suppression_converges_in_logarithmic_iterations(spark, nothing_is_small):
    records = [record(at(hours=36 * step), '[{"col": "a"}]') for step in range(1000)]
    with mock.patch.object(
        suppression, "checkpoint_with", wraps=frames.checkpoint_with
    ) as checkpoint_spy:
        actual_df = suppression.suppress_repeat_alerts(audit_log(spark, records))
    assert collect_sorted_tuples(actual_df, "notified_at", "suppressed_after") == [
        (at(3 * step), 1) for step in range(500)
    ]
    assert checkpoint_spy.call_count <= 11


@pytest.mark.parametrize("hub_degree", [0, 2000])
def test_reachable_nodes_match_breadth_first_search(spark, hub_degree):
    rng = random.Random(3)
    edges = [(n, (n + 1) % 13) for n in range(13)] + [
        (rng.randrange(10, 60), rng.randrange(13, 60)) for _ in range(70)
    ]
    edges += [(7, 100 + n) for n in range(hub_degree)] + [
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-3, 30),
    ]
    expected = []
    for origin in (0, 5, 20, 99):
        hops, frontier = {origin: 0}, {origin}
        while (
            frontier := {target for source, target in edges if source in frontier}
            - hops.keys()
        ):
            hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
        expected += sorted((origin, *entry) for entry in hops.items())
    origins_df = create_local_df(spark, [(0,), (5,), (20,), (99,)], "origin int")
    assert (
        collect_sorted_tuples(
            lineage.find_reachable_nodes(
                origins_df, create_local_df(spark, edges, "source int, target int")
            )
        )
        == expected
    )


def test_long_chain_traversal_converges_in_logarithmic_iterations(spark):
    chain_df = spark.range(500).selectExpr("id AS source", "id + 1 AS target")
    with mock.patch.object(
        frames, "checkpoint", wraps=frames.checkpoint
    ) as checkpoint_spy:
        reachable_df = lineage.find_reachable_nodes(
            spark.range(1).toDF("origin"), chain_df
        )
    assert (
        collect_sorted_tuples(reachable_df, "node", "hops")
        == [(n, n) for n in range(501)]
        and checkpoint_spy.call_count <= 12
    )


def test_counts_and_top_values_reuse_scans(spark, odd_warehouse):
    profiles_df = profile.column_profiles(
        [shop.orders(spark, odd_warehouse)], numeric=False
    )
    profiles_df.collect()
    query_plan = plan(profiles_df)
    assert query_plan.count("FileScan") == query_plan.count("ReusedExchange") == 3
    assert "Expand" not in query_plan and "Python" not in query_plan


def test_top_rows_are_limited_before_the_shuffle(spark, odd_warehouse):
    for query in (profiling.top_values, audit_queries.report_history_all_tables):
        assert re.search(
            r"WindowGroupLimit .* Partial", plan(query(spark, odd_warehouse))
        )


def test_filters_and_projections_are_pushed_down(spark, odd_warehouse):
    assert "GreaterThanOrEqual(created_at" in plan(
        volumes.daily_row_counts(spark, odd_warehouse)
    )
    assert "EqualTo(dataset,ecommerce)" in plan(
        audit_queries.report_history(spark, odd_warehouse)
    )
    query_plan = plan(
        saved_profiles.null_rate_anomalies(spark, odd_warehouse).select("column_name")
    )
    assert (
        "column_stats:array<struct<column_name:string,null_rate:double>>" in query_plan
        and "Exchange" not in query_plan
    )


def test_details_are_parsed_once(spark, odd_warehouse):
    assert (
        plan(audit_queries.anomaly_incidents(spark, odd_warehouse)).count("from_json")
        == 1
    )
