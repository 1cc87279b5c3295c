"""Batch anomaly detection, auditing and alerting for profiles that were saved without being checked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.frames import join_lookup, checkpoint_and_measure
from tablewatch.functions import clock
from tablewatch.operators import alerts, audit, detect, history, ordered
from tablewatch.operators.explain import TextModel, explain
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import AppendLog
from tablewatch.sources.warehouse import TABLE_KEY


def column_reports(profiles: DataFrame) -> DataFrame:
    """Build one report per profile using the null-rate and outlier rules."""
    return detect.build_reports(profiles, detect.column_findings()).drop(
        "schema_fields", "column_stats"
    )


def run_reports(profiles: DataFrame) -> DataFrame:
    """Build one report per table and run id. If profiles fall in the same second, keep the first to arrive."""
    return ordered.first_rows(
        column_reports(profiles), detect.RUN_KEY, ["profile_id"]
    ).drop("place")


def audit_profiles(
    profiles: DataFrame, log: AppendLog, model: TextModel | None = None
) -> None:
    """Append audit records for ``run_reports`` missing from the log. Logged runs are filtered out before detection."""
    runs = profiles.groupBy(*TABLE_KEY, clock.run_id("profiled_at").alias("run_id"))
    new_runs = log.unseen(runs.agg(F.min("profile_id").alias("profile_id")))
    log.append(
        audit.audit_records(
            explain(column_reports(_filter_profiles(profiles, new_runs)), model)
        )
    )


class ProfileOutbox:
    """An outbox that treats each saved profile as a separate run and queues its audit record as a regular message."""

    def __init__(self, output: Folder):
        schema = f"profile_id bigint, {alerts.OUTBOX_SCHEMA}"
        self.messages = AppendLog(
            output / "profile_outbox", schema, ["profile_id", "channel"]
        )

    def route(
        self, profiles: DataFrame, settings: DataFrame, model: TextModel | None = None
    ) -> DataFrame:
        """Queue any messages missing from the outbox and return a channel-to-success map for each alerted run."""

        def build_new_messages(
            runs: DataFrame, text_model: TextModel | None
        ) -> DataFrame:
            records = audit.audit_records(
                explain(column_reports(runs), text_model), "profile_id"
            )
            return self.messages.unseen(
                alerts.route(records, settings, alerts.CHANNELS)
            )

        # Message keys do not depend on the explanation, so call the model only for runs with missing messages.
        missing = build_new_messages(profiles, None)
        self.messages.append(
            missing
            if model is None
            else build_new_messages(_filter_profiles(profiles, missing), model)
        )
        routed = self.messages.read().join(
            profiles.select("profile_id"), "profile_id", "left_semi"
        )
        return alerts.channel_status(routed, history.PROFILE_KEY)


def _filter_profiles(profiles: DataFrame, ids_df: DataFrame) -> DataFrame:
    return join_lookup(
        profiles,
        checkpoint_and_measure(ids_df.select("profile_id")),
        ["profile_id"],
        "left_semi",
    )
