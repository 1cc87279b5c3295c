"""Tests for column and table profiling."""

import hashlib
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, get, lit, sqrt, udf

from tablewatch.functions import values
from tablewatch.functions.rules import NUMERIC_STATISTICS
from tablewatch.operators import (
    columns,
    duplicates,
    frequencies,
    profile,
    sampling,
    sketches,
)
from tablewatch.sources.warehouse import Table
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    collect_by_key,
    collect_dicts,
    table,
    collect_sorted_tuples,
)


def collect_column_profiles(*tables, **options):
    return collect_by_key(profile.column_profiles(tables, **options), "column_name")


@pytest.fixture(scope="module")
def every_type(spark):
    """Return a four-row table in which each column has two distinct values and one null."""
    parity_sql = "id % 2"
    column_exprs = {
        "flag": f"{parity_sql} = 1",
        "tiny": f"CAST({parity_sql} AS TINYINT)",
        "money": f"CAST({parity_sql} + 0.5 AS DECIMAL(38, 2))",
        "single": "CAST(element_at(array('0.0', '1.5', '-0.0'), INT(id) + 1) AS FLOAT)",
        "bytes": f"unhex(IF({parity_sql} = 1, 'FF', 'FE'))",
        "day": f"date_add(DATE '2025-01-01', INT({parity_sql}))",
        "local time": f"TIMESTAMP_NTZ '2025-03-09 02:30:00' + make_dt_interval(0, 0, 0, {parity_sql} / 1e6)",
        "repeated hour": f"timestamp_seconds(1762072200 + 3600 * ({parity_sql}))",
        "span": f"make_dt_interval(INT({parity_sql}))",
        "list": f"IF({parity_sql} = 1, array('a', NULL), array(NULL, 'a'))",
        "record": f"named_struct('x', IF(id = 0, 0D, -0D), 'y', timestamp_micros({parity_sql}))",
        "map": "CASE id WHEN 0 THEN map('a', 1, 'b', 2) WHEN 2 THEN map('b', 2, 'a', 1) ELSE map() END",
        "json": f"parse_json(concat('[', {parity_sql}, ']'))",
        "a.b`c": f"repeat('x', 1000) || ({parity_sql})",
        "value": f"9007199254740992 + {parity_sql}",
        "row_count": parity_sql,
    }
    df = spark.range(4).select(
        *(
            expr(f"IF(id < 3, {sql}, NULL)").alias(name)
            for name, sql in column_exprs.items()
        )
    )
    return Table("d", "every_type", df)


@pytest.fixture(scope="module")
def odd_numbers(spark):
    """Return a table of boundary values across numeric types, with nulls and skewed frequencies."""
    literals_by_type = {
        "bigint": [
            "9007199254740992",
            "9007199254740993",
            "-9223372036854775808",
            "0",
            "7",
        ],
        "float": ["0.1", "-0.0", "0.0", "NaN", "3.4e38", "1.4e-45"],
        "double": ["0.1", "-0.0", "NaN", "Infinity", "4.9e-324", "2e23", "1.5"],
        "decimal(15,2)": ["9999999999999.99", "9999999999999.98", "-0.01", "0.50", "0"],
        "decimal(15,15)": ["0.000000000000001", "0.999999999999999", "0"],
        "decimal(38,2)": ["1" * 36 + ".01", "1" * 36 + ".02", "0.50"],
    }
    literal_index = sqrt("id").cast("int") % 8
    column_exprs = (
        get(lit(literals), literal_index).cast(dtype).alias(dtype)
        for dtype, literals in literals_by_type.items()
    )
    return Table("d", "odd_numbers", spark.range(90).select(*column_exprs))


@pytest.mark.parametrize("partitions", [1, 7])
def test_profile_matches_pandas_regardless_of_partitioning(spark, partitions):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        {
            "id": np.arange(800),
            "total": np.where(rng.random(800) < 0.1, np.nan, rng.gamma(2, 30, 800)),
            "buyer": rng.choice(["ann", "bo", "", None], 800),
        }
    )
    actual = collect_column_profiles(
        Table("d", "t", spark.createDataFrame(pdf).repartition(partitions))
    )
    for name, series in pdf.items():
        assert actual[name]["null_rate"] == pytest.approx(series.isna().mean())
        assert actual[name]["cardinality"] == series.nunique()
    for name in ("id", "total"):
        expected = pdf[name].describe()[["mean", "std", "min", "max", "25%", "75%"]]
        assert [
            actual[name][statistic] for statistic in NUMERIC_STATISTICS
        ] == pytest.approx(list(expected))
    assert [actual["buyer"][statistic] for statistic in NUMERIC_STATISTICS] == [
        None
    ] * 6
    assert actual["buyer"]["top_values"] == list(pdf["buyer"].value_counts().index)


@pytest.mark.parametrize("top", [True, False])
def test_full_profile_reads_each_value_once(spark, top):
    read_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def track_read(value):
        read_count.add(1)
        return value

    dtypes = ("bigint", "double", "decimal(38,2)", "string")
    df = spark.range(5000, 5500, numPartitions=2).select(
        *(track_read("id").cast(dtype).alias(dtype) for dtype in dtypes)
    )
    actual = collect_column_profiles(Table("d", "t", df), top=top)
    assert [actual[dtype]["p25"] for dtype in dtypes] == [
        5124.75,
        5124.75,
        5124.75,
        None,
    ]
    assert read_count.value == 500 * len(dtypes)


def test_value_frequencies_preserve_numeric_string_representation(odd_numbers):
    value_key_rows = collect_dicts(
        odd_numbers.rows.select(
            *(values.value_key(field) for field in odd_numbers.rows.schema)
        )
    )
    expected = Counter(
        cell for row in value_key_rows for cell in enumerate(row.values())
    )
    actual = collect_sorted_tuples(
        frequencies.value_frequencies([odd_numbers]), "column_id", "value", "frequency"
    )
    assert Counter(actual) == Counter(
        (*cell, count) for cell, count in expected.items()
    )


@pytest.mark.parametrize("grouped", [False, True])
def test_frequency_based_statistics_match_row_based_statistics(
    spark, odd_numbers, grouped
):
    tables = [odd_numbers, Table("d", "empty", odd_numbers.rows.limit(0))]
    group_by = {"group": col("bigint") > 0} if grouped else None
    expected_df = profile.rule_inputs(tables, group_by).drop(
        "cardinality", "top_values"
    )
    assert_same_rows(
        profile.column_profiles(tables, group_by).toArrow(), expected_df.toArrow()
    )


def test_nan_is_treated_as_null(spark):
    actual = collect_column_profiles(
        table(spark, [(1.0,), (NAN,), (None,), (3.0,)], "x double")
    )["x"]
    assert (
        actual["null_rate"],
        actual["cardinality"],
        actual["mean"],
        actual["p25"],
    ) == (0.5, 2, 2, 1.5)
    assert actual["top_values"] == ["1.0", "3.0"]


def test_profile_includes_empty_and_all_null_columns(spark):
    actual = collect_column_profiles(
        table(spark, [], "empty int"),
        table(spark, [(None,), (NAN,)], "blank double", "u"),
    )
    assert [
        (row["row_count"], row["null_rate"])
        for row in (actual["empty"], actual["blank"])
    ] == [(0, None), (2, 1)]
    for row in actual.values():
        assert (row["cardinality"], row["top_values"], row["mean"], row["p75"]) == (
            0,
            [],
            None,
            None,
        )


def test_profiles_string_only_and_numeric_only_tables(spark):
    assert (
        collect_column_profiles(table(spark, [("a",)], "x string"))["x"]["cardinality"]
        == 1
    )
    assert collect_column_profiles(table(spark, [(1,)], "x int"))["x"]["std"] is None


@pytest.mark.parametrize(
    "profiler", [profile.column_profiles, sketches.approximate_profiles]
)
def test_all_types_are_compared_by_value(every_type, profiler):
    actual = collect_by_key(profiler([every_type]), "column_name")
    assert {
        name: (row["cardinality"], row["null_rate"]) for name, row in actual.items()
    } == dict.fromkeys(every_type.rows.columns, (2, 0.25))
    numeric_columns = {name for name, row in actual.items() if row["mean"] is not None}
    assert numeric_columns == {"tiny", "money", "single", "value", "row_count"}


def test_all_types_support_cardinality_checks_deduplication_and_sampling(every_type):
    assert frequencies.low_cardinality_columns([every_type]).count() == len(
        every_type.rows.columns
    )
    assert collect_sorted_tuples(
        duplicates.key_check(every_type), "distinct_rows", "conflicting_keys"
    ) == [(3, 0)]
    for sample_fn in (sampling.random_sample, sampling.repeatable_sample):
        assert sample_fn(every_type.rows, seed=1, fraction=1).count() == 4


def test_top_values_are_readable_and_ties_break_lexicographically(spark, every_type):
    actual = collect_column_profiles(
        every_type.only(["repeated hour", "money", "bytes"])
    )
    assert actual["repeated hour"]["top_values"] == [
        "2025-11-02T08:30:00.000000Z",
        "2025-11-02T09:30:00.000000Z",
    ]
    assert (actual["money"]["top_values"], actual["bytes"]["top_values"]) == (
        ["0.50", "1.50"],
        ["FE", "FF"],
    )
    numeric_table = table(
        spark, [(value,) for value in (*range(8, 14), 13, None, None, None)], "n int"
    )
    assert collect_column_profiles(numeric_table)["n"]["top_values"] == [
        "13",
        "10",
        "11",
        "12",
        "8",
    ]


def test_long_string_does_not_collide_with_its_digest(spark):
    long_string = "x" * 1000
    string_table = table(
        spark,
        [(long_string,), (hashlib.sha256(long_string.encode()).hexdigest(),)],
        "text string",
    )
    assert collect_column_profiles(string_table, top=False)["text"]["cardinality"] == 2


def test_profiles_wide_table_across_multiple_scans(spark):
    num_columns = 2 * columns.COLUMNS_PER_SCAN + 1
    wide_table = Table(
        "d",
        "wide",
        spark.range(1000, 1010).selectExpr(
            *(f"id + {n} AS c{n}" for n in range(num_columns))
        ),
    )
    for result_df in (
        profile.column_profiles([wide_table]),
        profile.rule_inputs([wide_table]),
    ):
        assert collect_sorted_tuples(result_df, "ordinal", "row_count", "p25") == [
            (n + 1, 10, 1002.25 + n) for n in range(num_columns)
        ]


def test_groups_are_profiled_separately(spark):
    source_table = table(
        spark, [("a", 1), ("a", 3), (None, 5), (None, None)], "kind string, x int"
    )
    result_df = profile.column_profiles([source_table], {"group": col("kind")}).where(
        "column_name = 'x'"
    )
    assert collect_sorted_tuples(
        result_df, "group", "null_rate", "cardinality", "mean"
    ) == [(None, 0.5, 1, 5), ("a", 0, 2, 2)]


def test_nested_profile_is_ordered_rounded_and_timestamped(spark):
    df = spark.range(32).selectExpr(
        "id AS z", "nullif(id, 0) / 3 AS a", "array(id) AS m"
    )
    (actual,) = collect_dicts(
        profile.table_profiles([Table("d", "t", df)], datetime(2025, 3, 1))
    )
    assert (actual["row_count"], actual["profiled_at"].astimezone(timezone.utc)) == (
        32,
        at(),
    )
    modes = [
        (field["column_name"], field["field_mode"]) for field in actual["schema_fields"]
    ]
    assert modes == [("z", "REQUIRED"), ("a", "NULLABLE"), ("m", "REPEATED")]
    assert (
        actual["column_stats"][1]["null_rate"],
        actual["column_stats"][1]["min_val"],
    ) == (0.0312, 0.3333)


def test_low_cardinality_columns_have_one_to_five_distinct_values(spark):
    df = spark.range(60).selectExpr(
        "1 AS one", "id % 5 AS five", "id % 6 AS six", "DOUBLE('NaN') AS none"
    )
    result_df = frequencies.low_cardinality_columns(
        [Table("d", "t", df), Table("d", "keys", spark.range(99))]
    )
    assert collect_sorted_tuples(
        result_df, "column_name", "cardinality", "value_count"
    ) == [("five", 5, 60), ("one", 1, 60)]
    assert frequencies.low_cardinality_columns(
        [Table("d", "keys", spark.range(99))]
    ).isEmpty()


def test_nested_field_profiles_count_struct_rows_and_array_elements(spark):
    rows = [({"w": 1.0}, [1, None]), ({"w": NAN}, []), (None, None)]
    result_df = profile.nested_field_profiles(
        [table(spark, rows, "box struct<w double>, sizes array<int>")]
    )
    assert collect_sorted_tuples(
        result_df, "column_name", "row_count", "null_count", "mean"
    ) == [("box.w", 3, 2, 1), ("sizes[]", 2, 1, 1)]
    assert profile.nested_field_profiles([table(spark, [(1,)], "flat int")]).isEmpty()
