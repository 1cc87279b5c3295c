"""Process a backlog of check requests. Invalid requests are quarantined with a reason and never fail the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    substring_index,
    when,
)

from tablewatch.frames import checkpoint, run_concurrently, union_all
from tablewatch.operators import alerts, audit, requests
from tablewatch.operators.detect import RUN_KEY
from tablewatch.operators.explain import TextModel, explain
from tablewatch.plans import outputs
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import AppendLog
from tablewatch.sources.warehouse import TABLE_KEY, Table

_REPORTS = f"{requests.REPORT_SCHEMA}, explanation string"
_RESPONSES = f"{_REPORTS}, alert_channels map<string, boolean>"


class RequestBacklog:
    """Tables for each stage of request processing. Each stores a request only once, so every step is idempotent.

    Requests for the same table within one second share a run id, so alert messages and audit records suffix it with
    ``_`` and the request id.
    """

    def __init__(self, output: Folder):
        self.spark = output.spark
        self.accepted = AppendLog(
            output / "accepted_requests", requests.ACCEPTED_SCHEMA, ["request_id"]
        )
        self.rejected = outputs.rejected_requests(output)
        self.reports = AppendLog(output / "request_reports", _REPORTS, ["request_id"])
        self.responses = AppendLog(output / "responses", _RESPONSES, ["request_id"])
        self.outbox = outputs.alert_outbox(output).section("requests")
        self.audit_log = outputs.project_audit_log(output)

    def screen(self, raw_requests: DataFrame) -> None:
        """Validate requests, storing valid ones as typed records and invalid ones in raw form."""
        validated = checkpoint(requests.validate(raw_requests))
        is_valid = col("first_error").isNull()
        writes = [
            lambda: self.accepted.append_new(validated.where(is_valid)),
            lambda: self.rejected.append_new(validated.where(~is_valid)),
        ]
        run_concurrently(self.spark, writes)

    def check(
        self,
        raw_requests: DataFrame,
        tables: Sequence[Table],
        model: TextModel | None = None,
    ) -> None:
        """Store a report with an explanation for each valid request for ``tables``, and reject the rest.

        Otherwise valid requests for other tables are rejected as ``unwatched_table``.
        """
        is_monitored = array(*TABLE_KEY).isin(
            [lit([table.dataset, table.name]) for table in tables]
        )
        rejection_reason = coalesce(
            "first_error", when(~is_monitored, "unwatched_table")
        )
        validated = checkpoint(
            self.reports.unseen(requests.validate(raw_requests)).withColumn(
                "first_error", rejection_reason
            )
        )
        valid_requests = validated.where(col("first_error").isNull()).drop("body")
        writes = [
            lambda: self.reports.append(
                explain(
                    requests.build_reports_from_tables(valid_requests, tables), model
                )
            ),
            lambda: self.rejected.append_new(
                validated.where(col("first_error").isNotNull())
            ),
        ]
        run_concurrently(self.spark, writes)

    def serve(
        self,
        raw_requests: DataFrame,
        tables: Sequence[Table],
        settings: DataFrame | None = None,
        model: TextModel | None = None,
    ) -> None:
        """Run ``check``, queue alerts, write an audit record under each request's project, and store responses last."""
        self.check(raw_requests, tables, model)
        pending_reports = checkpoint(self.responses.unseen(self.reports.read()))
        rekeyed_reports = pending_reports.withColumn(
            "run_id", concat_ws("_", "run_id", "request_id")
        )
        records = audit.audit_records(rekeyed_reports, "project_id")
        writes = [
            lambda: self.outbox.append_new(alerts.route(records, settings)),
            lambda: self.audit_log.append_new(records),
        ]
        run_concurrently(self.spark, writes)
        responses = pending_reports.join(
            alerts.channel_status(self.written(), ["request_id"]), "request_id", "left"
        )
        self.responses.append(
            responses.withColumn(
                "alert_channels", coalesce("alert_channels", create_map())
            )
        )

    def written(self) -> DataFrame:
        """Return one row per stored alert message or audit record.

        Each row has ``request_id``, the run key, ``channel``, ``target`` and ``anomaly_count``.
        """
        target = concat_ws(".", "project_id", "dataset", lit("dq_audit_log"))
        records = self.audit_log.read().withColumns(
            {"channel": lit("audit"), "target": target}
        )
        request_id = substring_index("run_id", "_", -1).cast("long").alias("request_id")
        return union_all(
            df.select(request_id, *RUN_KEY, "channel", "target", "anomaly_count")
            for df in (self.outbox.read(), records)
        )
