"""Verify that samples, sketches and learned models stay within their error bounds of the exact results."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tablewatch.frames import create_local_df
from tablewatch.operators import forecast, missingness, outliers, sampling, sketches
from tablewatch.plans import follow_up
from tablewatch.queries import (
    monitoring,
    profiling,
    reading,
    row_checks,
    saved_profiles,
    statements,
    volumes,
)
from tablewatch.sources import stores
from tablewatch.sources.warehouse import Table
from tests.support import (
    LOADS_SCHEMA,
    NAN,
    at,
    collect_by_key,
    connect,
    day,
    collect_dicts,
    profiles,
    saved,
    stats,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sf0.01", "odd rows"])
def data_dir(request, data_root, odd_warehouse):
    return (
        odd_warehouse if request.param == "odd rows" else str(data_root / request.param)
    )


def exact(data_dir, query_name):
    return (
        connect(data_dir).sql(statements.load(query_name)).to_arrow_table().to_pandas()
    )


def assert_near_quartiles(values, p25, p75):
    rank_error = 0.01 + 1 / len(values)
    assert values.min() <= p25 <= p75 <= values.max()
    for quantile, estimate in ((0.25, p25), (0.75, p75)):
        assert (values < estimate).mean() <= quantile + rank_error
        assert (values <= estimate).mean() >= quantile - rank_error


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 60,000 rows, a third of which are duplicates of a single row."""
    return spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS id", "IF(id % 3 = 0, NULL, id % 2) AS parity"
    )


@pytest.mark.parametrize("sample", [sampling.random_sample, sampling.repeatable_sample])
@pytest.mark.parametrize("limit", [100_000, 1500])
def test_sampling_is_uniform(skewed, sample, limit):
    ids = [row["id"] for row in collect_dicts(sample(skewed, seed=42, limit=limit))]
    if limit < 6000:
        assert len(ids) == limit
    else:
        assert abs(len(ids) - 6000) < 5 * math.sqrt(0.09 * 60_000)
    non_null_ids = [value for value in ids if value is not None]
    assert len(non_null_ids) == len(set(non_null_ids))
    assert len(non_null_ids) / len(ids) == pytest.approx(2 / 3, abs=0.05)
    assert np.mean(np.array(non_null_ids) < 30_000) == pytest.approx(0.5, abs=0.06)


def test_repeatable_sample_depends_on_seed_not_order_or_partitioning(skewed):
    def collect_sample(df, seed):
        return collect_sorted_tuples(sampling.repeatable_sample(df, seed, limit=700))

    assert (
        collect_sample(skewed, 1)
        == collect_sample(skewed.orderBy(desc("id")).repartition(5), 1)
        != collect_sample(skewed, 2)
    )


def test_repeatable_sample_handles_mid_sized_duplicate_groups(spark):
    sample_df = sampling.repeatable_sample(
        spark.range(200_000).selectExpr("id % 2000 AS id"), 1, limit=500
    )
    assert sample_df.count() == sample_df.distinct().count() == 500


def test_table_sample_is_subset_of_source(spark, data_dir):
    sample_df = reading.table_sample(spark, data_dir)
    orders_df = spark.read.parquet(f"{data_dir}/shop_orders.parquet").select(
        *sample_df.columns
    )
    assert abs(sample_df.count() - orders_df.count() / 10) < 5 * math.sqrt(
        0.09 * orders_df.count()
    )
    assert sample_df.exceptAll(orders_df).isEmpty()


def test_sampled_profile_approximates_full_profile(spark, data_dir):
    exact_stats = (
        exact(data_dir, "watched_statistics")
        .query("table_name == 'shop_orders'")
        .set_index("column_name")
    )
    actual = collect_by_key(
        profiling.sampled_table_profile(spark, data_dir), "column_name"
    )
    assert actual.keys() == set(exact_stats.index)
    for name, row in actual.items():
        assert row["row_count"] == exact_stats.row_count[name]
        assert abs(row["sample_rows"] - row["row_count"] / 10) < 5 * math.sqrt(
            0.09 * row["row_count"]
        )
        assert abs(row["null_rate"] - exact_stats.null_rate[name]) <= 2.5 / math.sqrt(
            row["sample_rows"]
        )
        assert row["cardinality"] <= min(
            row["sample_rows"], exact_stats.cardinality[name]
        )
        if exact_stats.is_numeric[name]:
            assert (
                exact_stats.min_val[name]
                <= row["min_val"]
                <= row["p25"]
                <= row["p75"]
                <= exact_stats.max_val[name]
            )


def findings(anomalies_pdf: pd.DataFrame, condition: str) -> dict:
    filtered_pdf = anomalies_pdf.query(condition).fillna(
        {"column_name": "", "metric_value": 0}
    )
    return filtered_pdf.set_index(
        ["table_name", "anomaly_type", "column_name", "severity"]
    ).metric_value.to_dict()


def test_approximate_check_detects_all_anomaly_types(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = monitoring.approx_anomalies(spark, data_dir).toPandas()
    expected = exact(data_dir, "detect_anomalies")
    assert set(actual.anomaly_type) == {
        "null_rate",
        "iqr_outlier",
        "volume_drift",
        "schema_change",
    }
    assert findings(actual, "seq > 0") == pytest.approx(findings(expected, "seq > 0"))


def test_sampled_check_uses_ten_percent_of_rows_and_runs_all_detectors(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    actual = monitoring.sampled_anomalies(spark, data_dir).toPandas()
    expected = exact(data_dir, "detect_anomalies")
    unsampled_filter = "anomaly_type in ('volume_drift', 'schema_change')"
    assert findings(actual, unsampled_filter) == pytest.approx(
        findings(expected, unsampled_filter)
    )
    critical_filter = "table_name == 'shop_orders' and severity == 'critical'"
    assert findings(actual, critical_filter) == pytest.approx(
        findings(expected, critical_filter), abs=0.05
    )
    assert ("shop_orders", "iqr_outlier", "amount", "low") in findings(
        actual, "seq > 0"
    )
    assert (
        abs(actual.sample_rows - actual.row_count / 10)
        < 5 * np.sqrt(0.09 * actual.row_count)
    ).all()


def test_sample_without_limit_scales_with_table_size(spark):
    assert sampling.random_sample(
        spark.range(3_000_000), 1, limit=None
    ).count() == pytest.approx(300_000, rel=0.01)


def test_approximate_profile(spark, data_dir):
    column_groups = exact(data_dir, "watched_cells").groupby(["part", "column_name"])
    actual = collect_dicts(profiling.approx_column_profile(spark, data_dir))
    assert len(actual) == column_groups.ngroups
    for row in actual:
        cells = column_groups.get_group((row["table_name"], row["column_name"]))
        assert (row["row_count"], row["null_count"]) == (
            len(cells),
            cells.value_text.isna().sum(),
        )
        assert row["approx_cardinality"] == pytest.approx(
            cells.value_text.nunique(), rel=0.05, abs=2
        )
        numeric_values = cells.x.dropna()
        if numeric_values.empty:
            assert row["min_val"] is row["approx_p25"] is None
        else:
            assert (row["min_val"], row["max_val"]) == (
                numeric_values.min(),
                numeric_values.max(),
            )
            assert_near_quartiles(numeric_values, row["approx_p25"], row["approx_p75"])


def test_approximate_profile_merges_many_partitions(spark):
    df = spark.range(0, 200_000, numPartitions=20).selectExpr(
        "IF(id < 50000, NULL, id + 1e12) AS x"
    )
    (actual,) = collect_dicts(sketches.approximate_profiles([Table("d", "t", df)]))
    values = pd.Series(np.arange(50_000, 200_000) + 1e12)
    assert (actual["null_rate"], actual["mean"], actual["std"]) == pytest.approx(
        (0.25, values.mean(), values.std())
    )
    assert actual["cardinality"] == pytest.approx(150_000, rel=0.03)
    assert_near_quartiles(values, actual["p25"], actual["p75"])


def test_approximate_top_values_for_orders(spark, data_dir):
    cells = exact(data_dir, "watched_cells").query("part == 'shop_orders'")
    actual = pd.DataFrame(collect_dicts(profiling.approx_top_values(spark, data_dir)))
    assert list(actual.column_name.value_counts()) == [5] * 5
    for name, top_values in actual.groupby("column_name"):
        counts = cells[cells.column_name == name].value_text.value_counts()
        tolerance = counts.sum() / 1000
        assert (
            abs(counts[top_values.value_text].to_numpy() - top_values.approx_frequency)
            <= tolerance
        ).all()
        assert (
            counts.drop(top_values.value_text).max()
            <= counts[top_values.value_text].min() + 2 * tolerance
        )


def test_approximate_top_values_when_sketch_capacity_is_exceeded(spark):
    df = spark.range(600_000).selectExpr(
        "id AS flat", "IF(id % 3 = 0, -1, id) AS hot", "nullif(id % 3, 0) AS few"
    )
    actual = collect_dicts(sketches.approximate_top_values(df, df.columns))
    assert Counter(row["column_name"] for row in actual) == {
        "flat": 5,
        "hot": 5,
        "few": 2,
    }
    for row in actual:
        is_frequent = row["column_name"] == "few" or (
            row["column_name"],
            row["value_rank"],
        ) == ("hot", 1)
        assert row["frequency"] == pytest.approx(200_000 if is_frequent else 1, abs=400)


def test_rolling_cardinality(spark, data_dir):
    orders = connect(data_dir).sql(
        "SELECT *, CAST(created_at AS DATE) AS dt FROM shop_orders WHERE dt IS NOT NULL"
    )
    orders = orders.to_arrow_table().to_pandas()
    actual = collect_dicts(profiling.approx_rolling_cardinality(spark, data_dir))
    assert len(actual) == 90 * 3 * 2
    for row in actual:
        in_window = orders.dt.between(
            row["dt"] - timedelta(days=row["window_days"] - 1), row["dt"]
        )
        values = orders[row["column_name"]][in_window]
        assert row["value_count"] == values.count()
        assert row["approx_cardinality"] == pytest.approx(
            values.nunique(), rel=0.05, abs=2
        )


def test_rolling_cardinality_is_zero_for_empty_window(spark):
    sketches_df = sketches.daily_distinct_sketches(
        create_local_df(spark, [(day(1), "")], "d date, x string"), "d", ["x"]
    )
    result_df = sketches.rolling_cardinality(sketches_df, ["x"], (day(0), day(3)), [2])
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "dt", "value_count", "approx_cardinality"
        )
    ] == [
        (0, 0),
        (1, 1),
        (1, 1),
        (0, 0),
    ]


def test_rolling_iqr_fences(spark, data_dir):
    cells = exact(data_dir, "order_measures").dropna(subset=["dt", "x"])
    daily_values = {key: group.x for key, group in cells.groupby(["dt", "column_name"])}
    actual = {
        (row["dt"], row["column_name"]): row
        for row in collect_dicts(row_checks.approx_rolling_fences(spark, data_dir))
    }
    for (dt, name), values in daily_values.items():
        baseline_groups = [
            group
            for (group_dt, column), group in daily_values.items()
            if column == name and 1 <= (dt - group_dt).days <= 7
        ]
        if baseline_groups:
            row, baseline = actual.pop((dt, name)), pd.concat(baseline_groups)
            assert (row["value_count"], row["baseline_count"]) == (
                len(values),
                len(baseline),
            )
            assert_near_quartiles(baseline, row["approx_p25"], row["approx_p75"])
            assert (
                row["outlier_count"]
                == (~values.between(row["lower_fence"], row["upper_fence"])).sum()
            )
    assert not actual


def test_forecast_is_accurate_on_held_out_days(spark, data_dir):
    daily_volumes = exact(data_dir, "volume_drift_by_day")
    train_day_counts = (
        daily_volumes[
            (daily_volumes.dt <= date(2025, 3, 17)) & (daily_volumes.row_count > 0)
        ]
        .groupby(["dataset", "table_name"])
        .size()
    )
    actual = pd.DataFrame(collect_dicts(volumes.volume_forecast(spark, data_dir)))
    assert (
        len(actual)
        == 14 * (train_day_counts >= 14).sum()
        == len(actual.merge(daily_volumes.drop(columns="verdict")))
    )
    non_empty_days = actual[actual.row_count > 0]
    assert (
        abs(non_empty_days.expected_rows - non_empty_days.row_count)
        / non_empty_days.row_count
    ).median() <= 0.08


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_held_out_days(
    spark,
):
    weekday_volumes = [100, 120, 100, 100, 100, 30, 0]
    row_counts = {
        offset: weekday_volumes[day(offset).weekday()] * (2 if offset >= 21 else 1)
        for offset in range(56)
    }
    row_counts |= {44: 9000, 45: 0, 58: 10**9}
    load_events = [
        (offset, "d", "t", day(offset), row_count, at(offset + 1))
        for offset, row_count in row_counts.items()
    ]
    actual = collect_dicts(
        forecast.forecast_volumes(
            create_local_df(spark, load_events, LOADS_SCHEMA),
            (day(0), day(55)),
            day(62),
        )
    )
    assert {
        row["dt"].weekday(): row["expected_rows"] for row in actual
    } == pytest.approx(
        {weekday: 2 * row_count for weekday, row_count in enumerate(weekday_volumes)}
    )
    assert Counter(row["verdict"] for row in actual) == {
        "spike": 1,
        "steady": 1,
        "drop": 5,
    }


def test_learned_null_limits(spark, data_dir):
    key_columns = ["dataset", "table_name", "column_name"]
    null_rates = exact(data_dir, "saved_statistics").query("0 <= null_rate <= 1")
    actual = {
        tuple(row[name] for name in key_columns): row
        for row in collect_dicts(saved_profiles.learned_null_limits(spark, data_dir))
    }
    for key, group in null_rates.groupby(key_columns):
        is_train = group.profiled_at < saved_profiles.LEARNING_END
        train_rates = group.null_rate[is_train]
        test_rates = group.null_rate[~is_train]
        if len(train_rates) >= 5:
            row = actual.pop(key)
            limit = row["learned_limit"]
            assert (train_rates > limit).mean() <= 0.1 and limit <= min(
                1, train_rates.max() + 0.02
            )
            assert (row["train_count"], row["test_count"]) == (
                len(train_rates),
                len(test_rates),
            )
            assert (row["learned_alerts"], row["fixed_alerts"]) == (
                (test_rates > limit).sum(),
                (test_rates >= 0.05).sum(),
            )
    assert not actual


def test_learned_limit_suppresses_sparse_column_alerts_and_detects_small_increase(
    spark, output
):
    train_profiles = [
        saved(n, at(n), columns=[stats("sparse", 0.9), stats("full", 0.0)])
        for n in range(5)
    ]
    test_profile = saved(
        9, at(9), columns=[stats("sparse", 0.9), stats("full", 0.03), stats("new", NAN)]
    )
    limits_df = follow_up.learn_null_limits(
        profiles(spark, [*train_profiles, test_profile]), at(8), output
    )
    assert collect_sorted_tuples(
        limits_df, "column_name", "learned_alerts", "fixed_alerts"
    ) == [("full", 1, 0), ("sparse", 0, 1)]
    assert collect_sorted_tuples(
        stores.load(output / "null_limits"), "learned_limit"
    ) == collect_sorted_tuples(limits_df, "learned_limit")


def test_missing_value_model_beats_base_rate_on_held_out_rows(spark, data_dir):
    base_rate, test_count = (
        connect(data_dir)
        .sql(
            "SELECT avg(CAST(customer_id IS NULL AS INT)) FILTER (loaded_at < '2025-03-01'), "
            "count(*) FILTER (loaded_at >= '2025-03-01') FROM shop_orders"
        )
        .fetchall()[0]
    )
    predictions = pd.DataFrame(
        collect_dicts(row_checks.missing_value_model(spark, data_dir))
    )
    assert (
        len(predictions) == test_count and predictions.probability.between(0, 1).all()
    )
    assert ((predictions.probability - predictions.is_missing) ** 2).mean() < (
        (base_rate - predictions.is_missing) ** 2
    ).mean()


def test_missing_value_model_backs_off_for_unseen_values(spark, output):
    schema = "channel string, region string, id int, loaded_at timestamp"
    train_rows = [(None, "n", None, at(0))] * 300 + [("web", "n", 1, at(0))] * 900
    test_rows = [
        (channel, region, None, at(5))
        for channel, region in ((None, "n"), (None, "?"), ("?", "n"), ("web", "n"))
    ]
    df = create_local_df(spark, train_rows + test_rows, schema)
    scored_df = follow_up.predict_missing_values(
        df, "id", ["channel", "region"], "loaded_at", at(1), output
    )
    probabilities = {
        (row["channel"], row["region"]): row["probability"]
        for row in collect_dicts(scored_df)
    }
    assert (
        1
        > probabilities[None, "n"]
        > probabilities[None, "?"]
        > probabilities["?", "n"]
        == 0.25
        > probabilities["web", "n"]
        > 0
    )
    daily_rates = collect_sorted_tuples(
        stores.load(output / "daily_null_rates"),
        "load_dt",
        "expected_null_rate",
        "actual_null_rate",
    )
    assert daily_rates == [(day(5), pytest.approx(sum(probabilities.values()) / 4), 1)]
    untrained_model = missingness.MissingValueModel.fit(df.limit(0), "id", ["channel"])
    assert set(collect_sorted_tuples(untrained_model.score(df), "probability")) == {
        (0.5,)
    }


def test_mahalanobis_distance_matches_numpy_and_is_null_for_small_or_singular_groups(
    spark,
):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    rows = [(None, *point) for point in points.tolist()]
    rows += [("few", *point) for point in points[:29].tolist()] + [
        ("flat", a, a, b, c) for a, b, c, _ in points.tolist()
    ]
    df = create_local_df(
        spark, rows, "kind string, a double, b double, c double, d double"
    )
    features = [col(name) for name in "abcd"]
    scored_df = outliers.with_mahalanobis_distance(
        df, outliers.fit_covariance_model(df, "kind", features), "kind", features
    )
    centred = points - points.mean(axis=0)
    expected = np.sqrt(
        (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1)
    )
    assert [
        distance
        for (distance,) in collect_sorted_tuples(
            scored_df.where("kind IS NULL"), "distance"
        )
    ] == pytest.approx(sorted(expected))
    assert set(
        collect_sorted_tuples(
            scored_df.where("kind IS NOT NULL"), "distance", "is_outlier"
        )
    ) == {(None, False)}
