"""Monitoring pipeline (profile, detect, explain, alert, audit) for on-demand checks and daily batch runs."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    create_map,
    lit,
    transform,
)

from tablewatch.frames import run_concurrently, create_local_df, union_all
from tablewatch.functions import clock, wording
from tablewatch.operators import alerts, audit, detect, profile
from tablewatch.operators.detect import RUN_KEY, Checks
from tablewatch.operators.explain import TextModel, explain
from tablewatch.plans import outputs
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import AppendLog, JsonStateStore
from tablewatch.sources.warehouse import (
    TABLE_KEY,
    Table,
    TableName,
    Warehouse,
    open_tables,
)

RETRIES = 2
RETRY_DELAY_SECONDS = 300
# Tables in the same query plan share stages, but planning time grows with the number of tables.
TABLES_PER_PLAN = 20

REPORT_SCHEMA = (
    f"profile_id bigint, {profile.PROFILE_SCHEMA}, run_id string, anomalies {detect.ANOMALIES_SCHEMA}, anomaly_count bigint, "
    f"critical_count bigint, has_anomalies boolean, volume_ratio double, previous_schema {profile.SCHEMA_FIELDS}, "
    "explanation string"
)
SUMMARY_SCHEMA = (
    "dataset string, table_name string, run_id string, anomaly_count bigint, critical_count bigint, "
    "volume_ratio double, audited boolean, attempts int"
)
FAILURE_SCHEMA = "dataset string, table_name string, run_id string, created_at timestamp, attempts int, error_text string"

Failures = dict[TableName, Exception]

log = logging.getLogger(__name__)


class IncompleteRunError(RuntimeError):
    """Raised when some tables could not be checked. The others are complete; rerun with the same run time to resume."""

    def __init__(self, failures: Failures):
        super().__init__(
            "could not check " + ", ".join(".".join(name) for name in failures)
        )
        self.failures = failures


@dataclass(frozen=True)
class Monitor:
    """Checks warehouse tables and writes profiles, reports, alerts, audit records and summaries under ``output``.

    A run is identified by its run time. A table's schema baseline is its latest stored profile as of that time. Full
    profiles are the default because the history jobs use them; ``profile.rule_inputs`` detects the same anomalies at
    lower cost.
    """

    warehouse: Warehouse
    output: Folder
    alert_settings: DataFrame | None = None
    checks: Checks = Checks(profiler=profile.column_profiles)
    model: TextModel | None = None
    retry_delay_seconds: float = RETRY_DELAY_SECONDS
    retries: int = RETRIES

    def check_table(
        self,
        dataset: str,
        table: str,
        run_time: datetime,
        lookback_days: int | None = None,
    ) -> DataFrame:
        """Check one table and return its nested response. Raise on an invalid lookback or an unknown table.

        ``lookback_days`` overrides the value in ``checks``, but a lookback registered for the table takes precedence.
        """
        checks = self.checks
        if lookback_days is not None:
            checks = replace(
                checks, limits=replace(checks.limits, lookback_days=lookback_days)
            )
        run = Run(replace(self, checks=checks), [(dataset, table)], run_time)
        run.record_reports()
        run.publish()
        return run.responses()

    def check_tables(self, names: Sequence[TableName], run_time: datetime) -> DataFrame:
        """Run the daily checks and return one summary row per table.

        Retries start only after all other tables have completed. If a table still fails after ``retries`` retries, a
        failure record is written, a failure email is queued and ``IncompleteRunError`` is raised.
        """
        run = Run(self, list(dict.fromkeys(names)), run_time)
        failures = self._attempt(run, number=1)
        for attempt in range(2, self.retries + 2):
            if failures:
                time.sleep(self.retry_delay_seconds)
                failures = self._attempt(run.of(list(failures)), attempt)
        if failures:
            run.record_failures(failures, attempts=self.retries + 1)
            raise IncompleteRunError(failures) from next(iter(failures.values()))
        return run.stored(run.summaries)

    def _attempt(self, run: "Run", number: int) -> Failures:
        """Run one attempt, checking tables in batches and bisecting failed batches to isolate the failing tables."""
        opened_tables, failures = {}, {}

        def open_table(name: TableName) -> None:
            try:
                opened_tables[name] = self.warehouse.table(*name)
            except Exception as error:
                failures[name] = error

        def check_batch(names: Sequence[TableName]) -> None:
            batch_run = run.of(names)
            try:
                batch_run.record_reports(opened_tables)
                batch_run.publish()
                batch_run.summarize(number)
            except Exception as error:
                if len(names) == 1:
                    failures[names[0]] = error
                else:
                    check_batch(names[: len(names) // 2])
                    check_batch(names[len(names) // 2 :])

        run_concurrently(
            self.output.spark, (partial(open_table, name) for name in run.unreported())
        )
        for names in batched(
            [name for name in run.names if name not in failures], TABLES_PER_PLAN
        ):
            check_batch(names)
        for name, error in failures.items():
            log.warning(
                "attempt %d to check %s failed: %s",
                number,
                ".".join(name),
                _error_text(error),
            )
        return failures


class Run:
    """One monitoring run over a set of tables. Every step is idempotent and writes only missing rows.

    Reports are persisted first and all other outputs are derived from them. A restart therefore never profiles a table
    twice, and an alert always matches its audit record, even if the table or the model's response has since changed.
    """

    def __init__(
        self, monitor: Monitor, names: Sequence[TableName], run_time: datetime
    ):
        if not names:
            raise ValueError("a run needs at least one table")
        self.monitor = monitor
        self.names = names
        self.time = clock.as_utc(run_time)
        output = monitor.output
        run_date = self.time.date().isoformat()
        self.reports = AppendLog(output / "reports", REPORT_SCHEMA, RUN_KEY).section(
            run_date
        )
        self.summaries = AppendLog(
            output / "run_summaries", SUMMARY_SCHEMA, RUN_KEY
        ).section(run_date)
        self.failures = AppendLog(
            output / "run_failures", FAILURE_SCHEMA, RUN_KEY
        ).section(run_date)
        self.outbox = outputs.alert_outbox(output).section(run_date)
        self.audit_log = outputs.audit_log(output)
        self.profiles = outputs.profile_store(output)
        self._id = clock.run_id(lit(self.time))
        self._is_ours = (col("run_id") == self._id) & array(*TABLE_KEY).isin(
            [lit(list(name)) for name in names]
        )

    def of(self, names: Sequence[TableName]) -> "Run":
        """Return this run restricted to the given tables."""
        return Run(self.monitor, names, self.time)

    def stored(self, table: AppendLog) -> DataFrame:
        """Read this run's rows from an output table."""
        return table.read().where(self._is_ours)

    def unreported(self) -> list[TableName]:
        """Return the tables that have no report yet."""
        reported = (
            self.stored(self.reports).select(*TABLE_KEY).collect()
            if self.reports.folder.exists()
            else []
        )
        return [name for name in self.names if name not in reported]

    def record_reports(self, opened: Mapping[TableName, Table] | None = None) -> None:
        """Profile the tables that have no report yet, detect and explain anomalies, and write the reports."""
        monitor, names = self.monitor, self.unreported()
        if not names:
            return
        tables = (
            open_tables(monitor.warehouse, names)
            if opened is None
            else [opened[name] for name in names]
        )
        previous_profiles = self.profiles.read().where(col("profiled_at") <= self.time)
        reports = detect.check_tables(
            tables, self.time, monitor.checks, previous_profiles
        )
        id_offset = array_position(
            lit([list(name) for name in names]), array(*TABLE_KEY)
        )
        extra_columns = {
            "profile_id": self._reserve_ids(len(names)) + id_offset,
            "volume_ratio": col("volume.ratio"),
        }
        self.reports.append(explain(reports.withColumns(extra_columns), monitor.model))

    def publish(self) -> None:
        """Write the profiles, outbox messages and audit records concurrently."""
        run_concurrently(
            self.monitor.output.spark,
            [self.store_profiles, self.queue_alerts, self.write_audit_records],
        )

    def store_profiles(self) -> None:
        """Append every report's profile, with or without anomalies, to the store used by the history jobs."""
        self.profiles.append_new(
            self.stored(self.reports),
            col("profiled_at") >= self.time.replace(microsecond=0),
        )

    def queue_alerts(self) -> None:
        """For each report with anomalies, queue one message per chat or email channel configured for its dataset."""
        records = audit.audit_records(self.stored(self.reports))
        self.outbox.append_new(
            alerts.route(records, self.monitor.alert_settings), self._is_ours
        )

    def write_audit_records(self) -> None:
        """Write one audit record per report with anomalies."""
        self.audit_log.append_new(
            audit.audit_records(self.stored(self.reports)), self._is_ours
        )

    def summarize(self, attempts: int = 1) -> None:
        """Write a summary per table with its anomaly counts and whether its record exists in the audit log."""
        audited = (
            self.stored(self.audit_log)
            .select(*RUN_KEY, lit(True).alias("audited"))
            .distinct()
        )
        summaries = (
            self.stored(self.reports)
            .join(audited, RUN_KEY, "left")
            .fillna({"audited": False})
        )
        self.summaries.append_new(
            summaries.withColumn("attempts", lit(attempts)), self._is_ours
        )

    def record_failures(self, failures: Failures, attempts: int) -> None:
        """Write a failure record for each failed table, and queue an email if its dataset has an alert address."""
        rows = [(*name, _error_text(error)) for name, error in failures.items()]
        failures_df = create_local_df(
            self.monitor.output.spark,
            rows,
            "dataset string, table_name string, error_text string",
        )
        run_metadata = {
            "run_id": self._id,
            "created_at": lit(self.time),
            "attempts": lit(attempts),
        }
        self.failures.append_new(failures_df.withColumns(run_metadata), self._is_ours)
        emails = alerts.build_failure_emails(
            self.stored(self.failures), self.monitor.alert_settings
        )
        self.outbox.append_new(emails, self._is_ours)

    def written(self) -> DataFrame:
        """Return the run key and ``channel`` of every message and audit record written for this run."""
        records = self.stored(self.audit_log).withColumn("channel", lit("audit"))
        return union_all(
            df.select(*RUN_KEY, "channel") for df in (self.stored(self.outbox), records)
        )

    def responses(self) -> DataFrame:
        """Return each table's counts, ``anomalies``, ``explanation`` and the ``alert_channels`` written to."""

        def drop_metric_fields(anomaly: Column) -> Column:
            return anomaly.dropFields("metric_value", "threshold")

        channels = alerts.channel_status(self.written(), RUN_KEY)
        return (
            self.stored(self.reports)
            .join(channels, RUN_KEY, "left")
            .select(
                wording.full_name().alias("full_name"),
                "run_id",
                "profiled_at",
                col("anomaly_count").alias("anomalies_found"),
                "critical_count",
                coalesce("alert_channels", create_map()).alias("alert_channels"),
                "explanation",
                transform("anomalies", drop_metric_fields).alias("anomalies"),
            )
        )

    def _reserve_ids(self, count: int) -> int:
        """Reserve ``count`` profile ids and return the id just before the reserved range.

        The ids stay reserved even if the run stops before writing its profiles.
        """
        id_store = JsonStateStore(self.monitor.output / "last_profile_id")
        max_id = (
            self.profiles.read().agg(F.max("profile_id")).first()[0]
            if self.profiles.folder.exists()
            else 0
        )
        last_id = max(id_store.read(0), max_id or 0)
        id_store.write(last_id + count)
        return last_id


def quality_gate(
    warehouse: Warehouse,
    names: Sequence[TableName],
    run_time: datetime,
    checks: Checks = Checks(),
) -> DataFrame:
    """Return the quality gate verdict without writing any output.

    Outliers are never critical, so only null counts and row counts are computed. The verdict is a single aggregate over
    all tables, so any unreadable table raises an error.
    """
    gate_checks = replace(checks, profiler=profile.null_profiles)
    return detect.evaluate_quality_gate(
        detect.check_tables(
            open_tables(warehouse, list(dict.fromkeys(names))), run_time, gate_checks
        )
    )


def _error_text(error: Exception) -> str:
    """Format the exception type and message, omitting JVM stack frames."""
    lines = (line for line in str(error).splitlines() if not line.startswith("\t"))
    return f"{type(error).__name__}: " + "\n".join(lines)
