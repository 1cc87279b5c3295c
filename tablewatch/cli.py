"""The command line. Results are printed as JSON lines, and the exit status is what a scheduler acts on."""

import argparse
import json
import pkgutil
import sys
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tablewatch import queries
from tablewatch.functions.values import TIMESTAMP_FORMAT_OPTIONS
from tablewatch.limits import LOOKBACK_DAYS, NULL_WARNING, Limits
from tablewatch.operators import audit, detect, profile, sampling, sketches
from tablewatch.plans import housekeeping
from tablewatch.plans.monitor import (
    RETRIES,
    RETRY_DELAY_SECONDS,
    IncompleteRunError,
    Monitor,
)
from tablewatch.session import build_session
from tablewatch.sources.folders import WORK_SETTING, Folder, work_folder
from tablewatch.sources.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    TableName,
    UnknownTableError,
    Warehouse,
    open_tables,
)

# Python itself exits with 1 after an uncaught error, and argparse with 2.
NO_RESULT_EXIT_CODE = 1
GATE_FAILED_EXIT_CODE = 3


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The status is 1 if there is no result, and 3 if the daily run's gate failed."""
    options = _build_parser().parse_args(arguments)
    try:
        return options.command(spark or build_session(), options) or 0
    except (IncompleteRunError, UnknownTableError, ValueError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return NO_RESULT_EXIT_CODE


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check one table, alert and audit, and print the response."""
    _print_rows(
        _build_monitor(spark, options).check_table(*options.tables[0], options.at)
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check several tables, alert and audit, and print a summary for each and the verdict."""
    summaries = _build_monitor(spark, options).check_tables(options.tables, options.at)
    verdict = detect.evaluate_quality_gate(summaries)
    _print_rows(summaries)
    _print_rows(verdict)
    return GATE_FAILED_EXIT_CODE if verdict.first().verdict == "failed" else 0


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the profiles of some tables."""
    tables = open_tables(_build_warehouse(spark, options), options.tables)
    _print_rows(profile.table_profiles(tables, options.at, _get_profiler(options)))


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a table's newest audit records."""
    dataset, table = options.table
    log = housekeeping.audit_history(Folder(spark, options.output), dataset)
    _print_rows(
        audit.report_history(log, dataset, table, options.limit).orderBy("recency")
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the audit log's newer appends into few files, for faster histories."""
    housekeeping.CompactedAuditLog(Folder(spark, options.output)).compact()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job on the shop warehouse, write its result as Parquet, and print where its other tables are."""
    output = options.output or work_folder(spark, options.name).path
    spark.conf.set(WORK_SETTING, output)
    try:
        queries.discover_queries()[options.name](spark, options.data_dir).write.parquet(
            options.result
        )
    finally:
        spark.conf.unset(WORK_SETTING)
    print(json.dumps({"result": options.result, "output": output}))


def _build_monitor(spark: SparkSession, options: argparse.Namespace) -> Monitor:
    def optional_table(path: str | None) -> DataFrame | None:
        return spark.read.parquet(path) if path else None

    checks = detect.Checks(
        limits=Limits(options.lookback_days, options.null_warning),
        date_column=options.date_column,
        profiler=_get_profiler(options),
        zscore=options.zscore,
        monitors=optional_table(options.monitors),
    )
    return Monitor(
        _build_warehouse(spark, options),
        Folder(spark, options.output),
        optional_table(options.alert_settings),
        checks,
        options.model,
        options.retry_delay,
        options.retries,
    )


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.data_dir is None:
        return CatalogWarehouse(spark, options.catalog)
    return FolderWarehouse(
        spark, options.data_dir, {name: dataset for dataset, name in options.tables}
    )


def _get_profiler(options: argparse.Namespace) -> profile.Profiler:
    return {
        "exact": profile.column_profiles,
        "rules": profile.rule_inputs,
        "approximate": sketches.approximate_profiles,
        "sampled": partial(
            sampling.sampled_profiles, seed=options.seed, limit=options.sample_rows
        ),
    }[options.method]


def _print_rows(rows: DataFrame) -> None:
    """For results that have one row per table named, or an explicit limit."""
    for (line,) in rows.select(
        to_json(struct("*"), TIMESTAMP_FORMAT_OPTIONS | {"ignoreNullFields": "false"})
    ).collect():
        print(line)


def _table_name(text: str) -> TableName:
    dataset, dot, name = text.partition(".")
    if not dot:
        raise argparse.ArgumentTypeError(f"expected DATASET.TABLE, not {text!r}")
    return dataset, name


def _build_parser() -> argparse.ArgumentParser:
    reading = argparse.ArgumentParser(add_help=False)
    source = reading.add_mutually_exclusive_group()
    source.add_argument(
        "--catalog",
        help="the Spark catalog that holds the tables (default: the current one)",
    )
    source.add_argument(
        "--data-dir", help="a folder of <table>.parquet files to read instead"
    )
    reading.add_argument(
        "--method",
        choices=("exact", "rules", "approximate", "sampled"),
        default="exact",
        help="rules is exact too, but leaves out distinct counts and top values; sampled reads a tenth",
    )
    reading.add_argument(
        "--sample-rows", type=int, help="the most rows of a sample (default: no limit)"
    )
    reading.add_argument("--seed", type=int, default=0, help="for --method sampled")
    now = datetime.now(timezone.utc)
    reading.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=now,
        help="the run time; repeat it to restart",
    )

    checking = argparse.ArgumentParser(add_help=False)
    checking.add_argument(
        "--output",
        required=True,
        help="the folder for reports, alerts and the audit log",
    )
    checking.add_argument(
        "--alert-settings", help="a Parquet table of dataset, chat_webhook and email_to"
    )
    checking.add_argument(
        "--monitors", help="a Parquet table of tables with their own limits"
    )
    checking.add_argument(
        "--model",
        type=pkgutil.resolve_name,
        metavar="MODULE:CALLABLE",
        help="writes explanations",
    )
    checking.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    checking.add_argument("--null-warning", type=float, default=NULL_WARNING)
    checking.add_argument(
        "--date-column",
        help="dates the rows (default: created_at, where a table has it)",
    )
    checking.add_argument(
        "--zscore", action="store_true", help="also apply the three-deviation rule"
    )
    checking.add_argument(
        "--retries",
        type=int,
        default=RETRIES,
        help="further attempts at a table that fails",
    )
    checking.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before each",
    )

    parser = argparse.ArgumentParser(
        prog="tablewatch", description="Data-quality checks for warehouse tables."
    )
    commands = parser.add_subparsers(required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        subparser.set_defaults(command=run)
        return subparser

    table = {"type": _table_name, "metavar": "DATASET.TABLE"}
    command(_check, reading, checking).add_argument("tables", nargs=1, **table)
    command(_daily, reading, checking).add_argument("tables", nargs="+", **table)
    command(_profile, reading).add_argument("tables", nargs="+", **table)

    history = command(_history)
    history.add_argument("table", **table)
    history.add_argument(
        "--output", required=True, help="the folder that the checks wrote to"
    )
    history.add_argument("--limit", type=int, default=audit.HISTORY_ROWS)

    command(_compact).add_argument(
        "--output", required=True, help="the folder that the checks wrote to"
    )

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(queries.discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--data-dir", required=True)
    query.add_argument("--result", required=True, help="a new folder")
    query.add_argument(
        "--output",
        help="for quarantines, outboxes and the like (default: under spark.checkpoint.dir)",
    )
    return parser
