"""Test data builders and helpers for comparing results."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewatch.frames import create_local_df
from tablewatch.operators.audit import AUDIT_SCHEMA
from tablewatch.operators.profile import PROFILE_SCHEMA
from tablewatch.sources.warehouse import Table

NAN = float("nan")
START = datetime(2025, 3, 1, tzinfo=timezone.utc)
LOADS_SCHEMA = "load_id bigint, dataset string, table_name string, dt date, rows_added bigint, loaded_at timestamp"


def at(days: float = 0, **offset: float) -> datetime:
    return START + timedelta(days=days, **offset)


def day(days: int) -> date:
    return at(days).date()


def table(
    spark: SparkSession, rows: list, schema: str, name: str = "t", dataset: str = "d"
) -> Table:
    return Table(dataset, name, create_local_df(spark, rows, schema))


def stats(name: str, null_rate: float | None = 0.0, **overrides) -> dict:
    return {
        "column_name": name,
        "dtype": "FLOAT64",
        "null_rate": null_rate,
        "cardinality": 100,
        **overrides,
    }


def make_numeric_stats(name: str, **overrides) -> dict:
    """Build column statistics with IQR fences at 10 and 90 that pass every rule, then apply ``overrides``."""
    return (
        stats(name, mean=50.0, std=15.0, min_val=20.0, max_val=80.0, p25=40.0, p75=60.0)
        | overrides
    )


def field(
    name: str, dtype: str | None = "STRING", mode: str | None = "NULLABLE"
) -> dict:
    return {"column_name": name, "dtype": dtype, "field_mode": mode}


def saved(
    profile_id: int,
    profiled_at: datetime,
    fields=(),
    columns=(),
    name: str = "t",
    dataset: str = "d",
) -> dict:
    return {
        "profile_id": profile_id,
        "dataset": dataset,
        "table_name": name,
        "profiled_at": profiled_at,
        "row_count": 10_000,
        "schema_fields": [
            field(spec) if isinstance(spec, str) else spec for spec in fields
        ],
        "column_stats": list(columns),
    }


def record(
    run_time: datetime,
    details: str,
    counts=(1, 0),
    name: str = "t",
    dataset: str = "d",
    **overrides,
) -> dict:
    return {
        "run_id": f"qc_{run_time:%Y%m%d_%H%M%S}",
        "dataset": dataset,
        "table_name": name,
        "anomaly_count": counts[0],
        "critical_count": counts[1],
        "anomaly_details": details,
        "llm_explanation": "explanation",
        "created_at": run_time,
    } | overrides


def profiles(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_local_df(
        spark, [row.values() for row in rows], f"profile_id bigint, {PROFILE_SCHEMA}"
    )


def audit_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_local_df(spark, [row.values() for row in rows], AUDIT_SCHEMA)


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts via Arrow, which keeps timestamps timezone-aware."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = collect_dicts(rows.select(*columns) if columns else rows)
    return sorted((tuple(row.values()) for row in records), key=_nulls_first_key)


def collect_by_key(rows: DataFrame, key: str) -> dict:
    return {row[key]: row for row in collect_dicts(rows)}


def plan(rows: DataFrame) -> str:
    """Return the current physical plan. After an action on ``rows``, this is the final adaptive (AQE) plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def prefetch_results(
    request, run_query: Callable[[str], pa.Table]
) -> Iterator[dict[str, Future]]:
    """Yield query futures keyed by the ``name`` parameter of each selected test that uses the calling module fixture.

    Small queries are dominated by single-threaded planning, so running a few concurrently is several times faster.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    names = dict.fromkeys(
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    # Parquet min/max statistics exclude NaN, so DuckDB would wrongly infer that a column contains no NaNs.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order on the columns of ``expected``, allowing float error from summation order."""
    exact_columns = [
        name
        for name in expected.column_names
        if not pa.types.is_floating(actual.schema.field(name).type)
    ]
    column_names = exact_columns + [
        name for name in expected.column_names if name not in exact_columns
    ]
    actual_rows, expected_rows = (
        sorted(
            zip(*(rows[name].to_pylist() for name in column_names)),
            key=_nulls_first_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        ), f"{column_names}: {left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
