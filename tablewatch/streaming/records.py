"""Streaming jobs that consume warehouse metadata: load notices, profiles, audit records and check requests.

State is stored in tables and updated with batch operators. Keyed streaming state would cause skew by sending all of the
busiest table's rows to a single task.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import DataStreamWriter

from tablewatch.frames import checkpoint, checkpoint_with, run_concurrently
from tablewatch.functions import clock, rules
from tablewatch.limits import Limits
from tablewatch.operators import (
    alerts,
    history,
    loads,
    ordered,
    profile,
    requests,
    volume,
)
from tablewatch.operators.detect import RUN_KEY
from tablewatch.plans import outputs
from tablewatch.plans.current_profiles import CurrentProfiles, NullRatesByDay
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import AppendLog, SnapshotTable
from tablewatch.sources.warehouse import TABLE_KEY
from tablewatch.streaming.job import StreamJob


class VolumeAlerts(StreamJob):
    """Evaluates each table's volume once per day, as soon as a load notice shows that the day's cutoff has passed.

    Alerts are committed atomically with the last evaluated day, so they are never duplicated or revised. Loads that
    arrive after their day's cutoff are written to a separate table.
    """

    _NOTICES = "load_id bigint, dataset string, table_name string, dt date, rows_added bigint, loaded_at timestamp"
    _ALERTS = "dataset string, table_name string, dt date, row_count bigint, mean_rows double, ratio double, severity string"

    def __init__(self, output: Folder, first_day: date, limits: Limits = Limits()):
        super().__init__(output)
        self.first_day, self.limits = first_day, limits
        self.timely_loads = AppendLog(
            output / "timely_loads", self._NOTICES, ["load_id"]
        )
        self.late_loads = AppendLog(output / "late_loads", self._NOTICES, ["load_id"])
        self.alerts = SnapshotTable(output / "volume_alerts", self._ALERTS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)

    def take(self, notices_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of load notices and evaluate any newly closed days."""
        is_late = col("loaded_at") >= clock.cutoff_time("dt")
        actions = [
            lambda: notices_df.agg(clock.last_closed_day(F.max("loaded_at"))).first()[
                0
            ],
            # Duplicates from the source or a replayed batch are safe here, since daily volumes count each load once.
            lambda: self.timely_loads.append(notices_df.where(~is_late)),
            lambda: self.late_loads.append_batch(notices_df.where(is_late).distinct()),
        ]
        last_closed_day = run_concurrently(self.output.spark, actions)[0]
        last_evaluated_day = self.alerts.label
        start_day = (
            date.fromisoformat(last_evaluated_day) + timedelta(days=1)
            if last_evaluated_day
            else self.first_day
        )
        if last_closed_day is not None and start_day <= last_closed_day:
            self.alerts.put(
                self._judge((start_day, last_closed_day)),
                last_closed_day.isoformat(),
                label=last_closed_day.isoformat(),
            )

    def results(self) -> DataFrame:
        return self.alerts.read()

    def _judge(self, period: clock.Period) -> DataFrame:
        limits = self.limits
        recent_loads_df = self.timely_loads.read().where(
            col("dt").between(*volume.extend_by_lookback(period, limits.lookback_days))
        )
        daily_volume_df = volume.volume_by_day(
            loads.daily_volumes(recent_loads_df), limits.lookback_days
        )
        status = rules.volume_verdict(
            col("volume.ratio"), limits.drop_fraction, limits.spike_ratio
        )
        evaluated_df = daily_volume_df.select(
            *TABLE_KEY,
            "dt",
            "volume.*",
            rules.volume_severity(status).alias("severity"),
        )
        return evaluated_df.where(
            col("dt").between(*period) & col("severity").isNotNull()
        )


class SchemaChangeMonitor(StreamJob):
    """Tracks each table's latest schema and logs added and removed columns. Stale profiles are ignored."""

    _SCHEMAS = (
        "profile_id bigint, dataset string, table_name string, profiled_at timestamp, "
        f"schema_fields {profile.SCHEMA_FIELDS}"
    )
    _CHANGES = (
        "profile_id bigint, baseline_id bigint, dataset string, table_name string, column_name string, "
        "change_kind string, severity string"
    )

    def __init__(self, output: Folder):
        super().__init__(output)
        self.schemas = CurrentProfiles(output / "newest_schemas", self._SCHEMAS)
        self.changes = AppendLog(
            output / "schema_changes", self._CHANGES, ["profile_id", "column_name"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*self.schemas.table.schema.names).writeStream.foreachBatch(
            self.compare
        )

    def compare(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's schema changes, then upsert its latest schemas."""
        # The upsert is the last step, so a matching label means this batch's changes have already been written.
        if self.schemas.table.label == str(batch_id):
            return
        stored_schemas_df = checkpoint(self.schemas.read(batch_df))
        self.changes.append_batch(
            history.schema_changes_on_arrival(stored_schemas_df.unionByName(batch_df))
        )
        self.schemas.merge(batch_df, label=str(batch_id))

    def results(self) -> DataFrame:
        return self.changes.read()


class AlertRelay(StreamJob):
    """Consumes the audit log and enqueues each run's earliest record with anomalies once per configured channel."""

    def __init__(self, output: Folder, settings_df: DataFrame):
        super().__init__(output)
        self.settings = settings_df
        self.outbox = outputs.alert_outbox(output)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.where(col("anomaly_count") > 0).writeStream.foreachBatch(
            self.queue
        )

    def queue(self, audit_df: DataFrame, batch_id: int) -> None:
        """Enqueue the alert messages that are not already in the outbox."""
        messages_df = alerts.route(
            ordered.first_rows(audit_df, RUN_KEY, ["created_at"]), self.settings
        )
        self.outbox.append_batch(messages_df, section="relayed")

    def results(self) -> DataFrame:
        return self.outbox.read()


class RequestResponder(StreamJob):
    """Responds to each check request once using stored profiles, and quarantines invalid requests with their raw body.

    Profiles are indexed by day when the job first starts; call ``rates.build`` to load newer ones.
    """

    _ANSWERS = "request_id bigint, outcome string, profile_id bigint, critical_count bigint, warning_count bigint"

    def __init__(self, output: Folder, profiles_df: DataFrame):
        super().__init__(output)
        self.profiles = profiles_df
        self.rates = NullRatesByDay(output)
        self.answers = AppendLog(output / "answers", self._ANSWERS, ["request_id"])
        self.rejected = outputs.rejected_requests(output)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self.rates.is_built:
            self.rates.build(self.profiles)
        return stream.writeStream.foreachBatch(self.respond)

    def respond(self, requests_df: DataFrame, batch_id: int) -> None:
        """Append the responses and rejected requests that are not already stored."""
        request_days = collect_set(clock.utc_day("received_at").cast("string"))
        batch, metrics = checkpoint_with(
            requests.validate(requests_df), days=request_days
        )
        validated_df = batch.rows
        null_rates = self.rates.read(map(date.fromisoformat, metrics["days"]))
        writes = [
            lambda: self.answers.append_batch(
                requests.build_reports_from_profiles(validated_df, null_rates)
            ),
            lambda: self.rejected.append_batch(
                validated_df.where(col("first_error").isNotNull())
            ),
        ]
        run_concurrently(self.output.spark, writes)

    def results(self) -> DataFrame:
        return self.answers.read()
