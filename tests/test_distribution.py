"""Compare exact moments and quantiles with NumPy reference results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from tablewatch.frames import create_local_df
from tablewatch.operators import clipping, distribution
from tests.support import collect_by_key, collect_dicts

QUANTILES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99, "p100": 1.0}


def make_grouped_values_df(spark, groups):
    rows = [
        (key, None if value is None else float(value))
        for key, values in groups.items()
        for value in values
    ]
    return create_local_df(spark, rows, "key string, value double")


def make_edge_case_groups():
    rng = np.random.default_rng(1)
    return {
        None: rng.normal(0, 1, 2000),
        "far from zero": 1e15 + rng.integers(0, 10**6, 3000),
        "heavy tail": rng.pareto(0.2, 2000),
        "a third equal": [*[7.001] * 1000, *rng.uniform(7, 7.002, 2000)],
        "adjacent doubles": 1 + np.arange(500) * np.finfo(float).eps,
        "subnormal": np.arange(-40, 61) * 5e-324,
        "two": [1, 2],
    }


@pytest.mark.parametrize("fan_out", [distribution.FAN_OUT, 8])
def test_summary_matches_numpy_regardless_of_fan_out(spark, fan_out):
    groups = make_edge_case_groups()
    actual = collect_by_key(
        distribution.summarize(
            make_grouped_values_df(spark, groups), ["key"], QUANTILES, fan_out=fan_out
        ),
        "key",
    )
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        quantiles = [actual[key][name] for name in QUANTILES]
        assert quantiles == pytest.approx(
            list(np.quantile(values, list(QUANTILES.values()))), rel=3e-16, abs=0
        )
        assert (actual[key]["min_val"], actual[key]["max_val"]) == (
            min(values),
            max(values),
        )
        assert actual[key]["mean"] == pytest.approx(np.mean(values), rel=1e-12)
        assert actual[key]["std"] == pytest.approx(np.std(values, ddof=1), rel=1e-6)


@pytest.mark.parametrize("fan_out", [distribution.FAN_OUT, 8])
def test_weighted_summary_matches_summary_of_repeated_values(spark, fan_out):
    groups = {
        key: np.repeat(values, np.arange(len(values)) % 3 + 1)
        for key, values in make_edge_case_groups().items()
    }
    repeated_df = make_grouped_values_df(
        spark, groups | {"one": [5, None], "constant": [0.1] * 999, "missing": [None]}
    )
    frequencies_df = repeated_df.groupBy("key", "value").agg(
        count("*").alias("frequency")
    )
    actual = collect_by_key(
        distribution.summarize(
            frequencies_df, ["key"], QUANTILES, fan_out=fan_out, weighted=True
        ),
        "key",
    )
    expected = collect_by_key(
        distribution.summarize(repeated_df, ["key"], QUANTILES), "key"
    )
    for key in groups:
        assert actual[key].pop("mean") == pytest.approx(
            expected[key].pop("mean"), rel=1e-12
        )
        assert actual[key].pop("std") == pytest.approx(
            expected[key].pop("std"), rel=1e-6
        )
    assert actual == expected


def test_summary_without_broadcasts(spark, nothing_is_small):
    groups = make_edge_case_groups()
    actual = collect_by_key(
        distribution.summarize(make_grouped_values_df(spark, groups), ["key"]), "key"
    )
    assert {key: row["p25"] for key, row in actual.items()} == {
        key: pytest.approx(np.quantile(values, 0.25), rel=3e-16, abs=0)
        for key, values in groups.items()
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e100, 1e100), min_size=1, max_size=30),
        min_size=5,
        max_size=10,
    )
)
def test_quartiles_of_arbitrary_doubles(spark, samples):
    groups = {str(index): values for index, values in enumerate(samples)}
    actual = collect_by_key(
        distribution.summarize(
            make_grouped_values_df(spark, groups), ["key"], fan_out=4
        ),
        "key",
    )
    for key, values in groups.items():
        tolerance = 1e-15 * max(map(abs, values))
        assert [actual[key]["p25"], actual[key]["p75"]] == pytest.approx(
            np.quantile(values, [0.25, 0.75]), abs=tolerance
        )


def test_degenerate_groups(spark):
    groups = {
        "one": [5, None],
        "constant": [0.1] * 999,
        "missing": [None],
        "infinite": [-math.inf, 1, 2, 1.7e308, math.inf],
    }
    actual = collect_by_key(
        distribution.summarize(
            make_grouped_values_df(spark, groups), ["key"], fan_out=2
        ),
        "key",
    )
    assert "missing" not in actual
    assert (
        actual["one"]["value_count"],
        actual["one"]["std"],
        actual["one"]["p75"],
    ) == (1, None, 5)
    assert (actual["constant"]["mean"], actual["constant"]["std"]) == (0.1, 0)
    assert (actual["infinite"]["p25"], actual["infinite"]["p75"]) == (1, 1.7e308)


def test_coarse_buckets_preserve_sort_order_of_doubles(spark):
    random_doubles = (
        np.random.default_rng(2).integers(0, 2**64, 20_000, dtype=np.uint64).view(float)
    )
    values = [
        *random_doubles[~np.isnan(random_doubles)],
        *np.linspace(255, 259, 4097),
        0.0,
        math.inf,
        -math.inf,
    ]
    rows = collect_dicts(
        make_grouped_values_df(spark, {"all": values}).withColumn(
            "bucket", distribution.coarse_bucket(col("value"))
        )
    )
    buckets = [row["bucket"] for row in sorted(rows, key=lambda row: row["value"])]
    assert buckets == sorted(buckets)


def test_weighted_moments_match_moments_of_repeated_values(spark):
    rng = np.random.default_rng(3)
    values = 1e9 + rng.normal(0, 1, 300)
    weights = rng.integers(1, 50, 300)
    rows = [("k", float(value), int(weight)) for value, weight in zip(values, weights)]
    frequencies_df = create_local_df(
        spark, rows, "key string, value double, frequency bigint"
    )
    actual = distribution.weighted_moments(frequencies_df, ["key"]).first()
    repeated = np.repeat(values, weights)
    assert (actual.value_count, actual.cardinality) == (len(repeated), 300)
    assert actual.std == pytest.approx(np.std(repeated, ddof=1), rel=1e-6)


@pytest.mark.parametrize("max_clips", [2, clipping.MAX_CLIPS])
def test_sigma_clipping_matches_reference_loop(spark, max_clips):
    groups = {
        None: [*range(50), 1e3, 1e6, 1e15, -1e12],
        "becomes constant": [*[0.1] * 40, 9],
        "settled": [1, 2, 3],
        "single": [4],
    }
    actual = collect_by_key(
        clipping.clip(
            make_grouped_values_df(spark, groups | {"missing": [None]}),
            ["key"],
            max_clips,
        ),
        "key",
    )
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        inliers, iterations = np.array(values, float), 0
        while (
            iterations < max_clips
            and np.ptp(inliers)
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        row = actual[key]
        assert (row["value_count"], row["clips"], row["kept_count"]) == (
            len(values),
            iterations,
            len(inliers),
        )
        assert (row["mean"], row["min_val"], row["max_val"]) == pytest.approx(
            (inliers.mean(), inliers.min(), inliers.max())
        )
