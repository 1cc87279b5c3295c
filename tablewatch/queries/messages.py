"""Jobs that generate anomaly explanations and alerts."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    lit,
    size,
    when,
)

from tablewatch.frames import checkpoint
from tablewatch.functions import wording
from tablewatch.operators import alerts, audit, detect, suppression
from tablewatch.operators.audit import RECORD_KEY
from tablewatch.operators.explain import TextModel, explain
from tablewatch.operators.history import PROFILE_KEY
from tablewatch.plans.saved_runs import ProfileOutbox
from tablewatch.queries import shop
from tablewatch.sources.folders import work_folder
from tablewatch.sources.stores import save


def explanation_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text-model prompt for each stored report."""
    return _read_stored_reports(spark, data_dir).select(
        *RECORD_KEY,
        size("anomalies").alias("finding_count"),
        wording.finding_lines("anomalies").alias("finding_lines"),
        wording.prompt(wording.full_name(), col("run_id"), "anomalies").alias("prompt"),
    )


def rule_based_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a rule-based explanation for each stored report, without calling a model."""
    sections = {
        "critical": wording.get_descriptions("anomalies", critical=True),
        "other": wording.get_descriptions("anomalies", critical=False),
    }
    return _read_stored_reports(spark, data_dir).select(
        *RECORD_KEY,
        *(size(items).alias(f"{name}_items") for name, items in sections.items()),
        *(
            when(size(items) > 0, array_join(items, "\n")).alias(f"{name}_list")
            for name, items in sections.items()
        ),
        wording.format_rule_explanation(wording.full_name(), "anomalies").alias(
            "explanation"
        ),
    )


def model_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each stored report with the offline dry-run model, falling back to rules if the call fails."""
    reports = explain(_read_stored_reports(spark, data_dir), _dry_run_model())
    return reports.select(*RECORD_KEY, "origin", "reply", "explanation")


def explain_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an explanation or a no-anomalies message for each saved profile, with the affected columns."""
    reports = explain(
        detect.build_reports(
            shop.read(spark, data_dir, "saved_profiles"), detect.column_findings()
        )
    )
    critical_columns = F.filter("anomalies", _is_critical)["column_name"]
    affected_columns = array_intersect(
        "column_stats.column_name", "anomalies.column_name"
    )
    return reports.select(
        *PROFILE_KEY,
        "origin",
        array_join(critical_columns, ",").alias("critical_columns"),
        array_join(array_except(affected_columns, critical_columns), ",").alias(
            "warning_columns"
        ),
        "explanation",
    )


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route alerts for each saved profile with anomalies to its dataset's channels and return the outbox contents."""
    outbox = ProfileOutbox(work_folder(spark, "alerts"))
    outbox.route(
        shop.read(spark, data_dir, "saved_profiles"),
        shop.read(spark, data_dir, "alert_settings"),
    )
    return outbox.messages.read().select(
        *PROFILE_KEY, "channel", "target", "anomaly_count", lit(True).alias("written")
    )


def chat_alert_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat payload for each stored report whose dataset has a chat channel."""
    marker = alerts.chat_marker().alias("marker")
    excerpt = alerts.chat_excerpt().alias("excerpt")
    return _route_alerts(spark, data_dir, "chat").select(
        *RECORD_KEY, "target", marker, excerpt, "payload"
    )


def email_alert_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the email for each stored report whose dataset has an alert address."""
    return _route_alerts(spark, data_dir, "email").select(
        *RECORD_KEY,
        col("target").alias("recipient"),
        wording.full_name().alias("full_name"),
        "anomaly_count",
        "subject",
        col("payload").alias("body"),
    )


def alert_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that remain after throttling each finding to at most one alert every 72 hours."""
    return suppression.suppress_repeat_alerts(
        shop.read(spark, data_dir, "dq_audit_log")
    )


def outbox_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert delivery status per audited run from sender receipts, and save undelivered alerts for retry."""
    log = shop.read(spark, data_dir, "dq_audit_log")
    messages = alerts.route(log, shop.read(spark, data_dir, "alert_settings"))
    queued = messages.groupBy(*detect.RUN_KEY, "channel").agg(
        F.min("created_at").alias("queued_at")
    )
    status = checkpoint(
        alerts.with_delivery_status(
            queued, shop.read(spark, data_dir, "alert_receipts")
        )
    )
    save(
        status.where(col("status") != "delivered"),
        work_folder(spark, "alerts") / "undelivered_alerts",
    )
    return status


def _dry_run_model() -> TextModel:
    """Return an offline stub model whose behavior depends on the last digit of the prompt's first run id.

    The stub raises on 0 (or if there is no run id), returns None on 5, and otherwise returns a canned reply.
    """

    def generate_reply(
        prompt: str, *, max_tokens: int, temperature: float
    ) -> str | None:
        run_id_match = re.search("qc_[0-9]{8}_[0-9]{6}", prompt)
        if run_id_match is None or run_id_match[0].endswith("0"):
            raise RuntimeError(
                "the dry-run model needs a run id that does not end in 0"
            )
        return (
            None if run_id_match[0].endswith("5") else f"  reviewed {run_id_match[0]}\n"
        )

    return generate_reply


def _is_critical(anomaly: Column) -> Column:
    return anomaly["severity"] == "critical"


def _read_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.stored_reports(shop.read(spark, data_dir, "dq_audit_log"))


def _route_alerts(spark: SparkSession, data_dir: str, channel: str) -> DataFrame:
    log = shop.read(spark, data_dir, "dq_audit_log")
    records = audit.deduplicate_records(
        log, "anomaly_count", "critical_count", "llm_explanation"
    )
    return alerts.route(
        records, shop.read(spark, data_dir, "alert_settings"), [channel]
    )
