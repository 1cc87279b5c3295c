"""Streaming data quality checks on a table's incoming rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_sub
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablewatch.frames import checkpoint, run_concurrently, checkpoint_and_measure
from tablewatch.functions.clock import cutoff_time, utc_day
from tablewatch.functions.values import column
from tablewatch.limits import Limits
from tablewatch.operators import audit, detect, outliers, profile
from tablewatch.operators.explain import explain
from tablewatch.plans import outputs
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import (
    AppendLog,
    JsonStateStore,
    DayArchive,
    SnapshotTable,
    stored_schema,
)
from tablewatch.sources.warehouse import Table, TableName
from tablewatch.streaming.job import StreamJob


class DeliveryMonitor(StreamJob):
    """Applies the null-rate and outlier rules to each delivery (one UTC load day) and writes one audit record for it.

    Exact quartiles cannot be computed incrementally, so each micro-batch only stores its numeric values and null
    indicators and marks its days as pending. Pending days are evaluated in full when a later day begins or the job has
    caught up. Late rows mark a day as pending again and its result is overwritten, so the output does not depend on
    micro-batch boundaries.
    """

    def __init__(
        self,
        output: Folder,
        name: TableName,
        load_column: str,
        limits: Limits = Limits(),
    ):
        super().__init__(output)
        self.name = name
        self.load_column = load_column
        self.limits = limits
        self.days = JsonStateStore(output / "open_days")
        self.received = output / "received_values"
        self.audit_log = outputs.delivery_audit_log(output)
        summary_schema = "load_dt date, run_id string, row_count bigint, anomaly_count bigint, critical_count bigint"
        self.summaries = SnapshotTable(output / "delivery_summaries", summary_schema)
        self._catching_up = False

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)

    def catch_up(self, stream: DataFrame) -> None:
        """Process the backlog and evaluate it once at the end, however many batches and days it spans."""
        self._catching_up = True
        try:
            super().catch_up(stream)
        finally:
            self._catching_up = False

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Archive a micro-batch's rule inputs. If it starts a new day, evaluate the earlier pending days."""
        inputs_df = profile.project_rule_inputs(
            batch_df, {"_load_dt": utc_day(column(self.load_column))}
        )
        batch_days = DayArchive(self.received, inputs_df.schema, "_load_dt").add(
            str(batch_id), inputs_df
        )
        latest_day, pending_days = self.days.read(("", []))
        pending_days = sorted({*pending_days, *map(date.isoformat, batch_days)})
        if pending_days and pending_days[-1] > latest_day and not self._catching_up:
            self.judge(pending_days[:-1])
            latest_day = pending_days[-1]
            pending_days = pending_days[-1:]
        self.days.write((latest_day, pending_days))

    def settle(self) -> None:
        latest_day, pending_days = self.days.read(("", []))
        self.judge(pending_days)
        self.days.write((max([latest_day, *pending_days]), []))

    def judge(self, iso_days: Sequence[str]) -> None:
        """Evaluate the given load days and overwrite their summaries and audit records."""
        if not iso_days:
            return
        days = list(map(date.fromisoformat, iso_days))
        archive = DayArchive(self.received, stored_schema(self.received), "_load_dt")
        column_stats_df = profile.rule_inputs(
            [Table(*self.name, archive.read(days))], {"load_dt": col("_load_dt")}
        )
        profiles_df = profile.nest_profiles(
            column_stats_df.where(col("column_name") != "_load_dt"), ["load_dt"]
        )
        timestamped_df = profiles_df.withColumn("profiled_at", cutoff_time("load_dt"))
        reports_df = checkpoint(
            explain(
                detect.build_reports(
                    timestamped_df, detect.column_findings(self.limits, fresh=True)
                )
            )
        )
        writes = [
            lambda: self.audit_log.replace_days(
                audit.audit_records(reports_df),
                date_sub(utc_day("created_at"), 1),
                days,
            ),
            lambda: self.summaries.replace_days(reports_df, col("load_dt"), days),
        ]
        run_concurrently(self.output.spark, writes)

    def results(self) -> DataFrame:
        """Return each delivery's summary with the number of ``audit_records`` stored for it."""
        audit_counts_df = (
            self.audit_log.read()
            .groupBy("run_id")
            .agg(count("*").alias("audit_records"))
        )
        summaries_df = self.summaries.read()
        return (
            summaries_df.join(audit_counts_df, "run_id", "left")
            .select(*summaries_df.columns, "audit_records")
            .fillna(0, "audit_records")
        )


class OutlierMonitor(StreamJob):
    """Reports, once each, the incoming rows whose value is outside their group's stored outlier fences.

    Outliers are deduplicated against the findings table, so the stream is stateless and duplicates are detected
    however late they arrive.
    """

    def __init__(
        self, output: Folder, schema: StructType, key: str, group: str, name: str
    ):
        super().__init__(output)
        self.group, self.name = group, name
        fence_schema = StructType.fromDDL("lower_fence double, upper_fence double")
        self.fences = SnapshotTable(
            output / "fences", StructType([schema[group], *fence_schema])
        )
        findings_schema = StructType(
            [schema[key], schema[group], schema[name], *fence_schema]
        ).add("own_fences", "boolean")
        self.findings = AppendLog(
            output / "outlier_rows", findings_schema.toNullable(), [key, group, name]
        )

    def learn(self, baseline_df: DataFrame) -> None:
        """Compute and store outlier fences from baseline data. They take effect the next time the job starts."""
        self.fences.put(outliers.group_fences(baseline_df, self.group, self.name))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        df = stream.select(*map(column, self.findings.key))
        outliers_df = outliers.find_outlier_rows(
            df, checkpoint_and_measure(self.fences.read()), self.group, self.name
        )
        return outliers_df.writeStream.foreachBatch(
            lambda batch_df, _: self.findings.append_batch(batch_df.distinct())
        )

    def results(self) -> DataFrame:
        return self.findings.read()
