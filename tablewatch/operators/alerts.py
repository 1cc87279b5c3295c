"""Build alert messages for a dataset's configured channels. Messages go to an outbox and are sent elsewhere.

The input is always audit records, either newly built from reports or read back from the audit log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count,
    count_if,
    from_json,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from tablewatch.frames import join_lookup, checkpoint_and_measure, create_empty_df
from tablewatch.functions import wording
from tablewatch.functions.values import TIMESTAMP_FORMAT_OPTIONS
from tablewatch.operators.audit import AUDIT_FIELDS

NOTIFICATION_CHANNELS = ("chat", "email")
CHANNELS = ("audit", *NOTIFICATION_CHANNELS)
FAILURE_CHANNEL = "failure_email"
# Chat services reject text blocks longer than 3,000 characters.
CHAT_EXCERPT_LENGTH = 2900

SETTINGS_SCHEMA = "dataset string, chat_webhook string, email_to string"
OUTBOX_SCHEMA = (
    "dataset string, table_name string, run_id string, channel string, target string, created_at timestamp, "
    "anomaly_count bigint, critical_count bigint, subject string, payload string"
)


def chat_marker() -> Column:
    """Return ``red`` if a record has critical anomalies, otherwise ``yellow``."""
    return when(col("critical_count") > 0, "red").otherwise("yellow")


def chat_excerpt() -> Column:
    """Truncate a record's explanation to fit a chat message. Emails and the audit log keep the full text."""
    return substring("llm_explanation", 1, CHAT_EXCERPT_LENGTH)


def route(
    records: DataFrame,
    settings: DataFrame | None,
    channels: Sequence[str] = NOTIFICATION_CHANNELS,
) -> DataFrame:
    """Build one message per configured channel for each record with anomalies.

    Adds ``channel``, ``target``, ``subject`` and ``payload``. Severity does not affect routing. A null or empty
    setting disables a channel; the audit channel needs no setting.
    """
    targets = {
        "audit": concat("dataset", lit(".dq_audit_log")),
        "chat": col("chat_webhook"),
        "email": col("email_to"),
    }
    routes = array(
        *(
            struct(lit(name).alias("channel"), targets[name].alias("target"))
            for name in channels
        )
    )
    routed_df = (
        _with_addresses(records.where(col("anomaly_count") > 0), settings)
        .select(*records.columns, inline(routes))
        .where(col("target") != "")
    )
    is_chat = col("channel") == "chat"
    is_email = col("channel") == "email"
    payload = (
        when(is_chat, _chat_payload())
        .when(is_email, concat("run_id", lit("\n\n"), "llm_explanation"))
        .otherwise(
            to_json(
                struct(*(name for name in AUDIT_FIELDS if name in records.columns)),
                TIMESTAMP_FORMAT_OPTIONS,
            )
        )
    )
    subject = when(
        is_email,
        wording.format_email_subject(wording.full_name(), col("anomaly_count")),
    )
    return routed_df.withColumns({"subject": subject, "payload": payload})


def build_failure_emails(failures: DataFrame, settings: DataFrame | None) -> DataFrame:
    """Build one message per failed check whose dataset has an email address.

    Failure emails use a separate channel, so that a retry of the same run can still queue its findings.
    """
    table = wording.full_name()
    null_long = lit(None).cast("long")
    message = {
        "channel": lit(FAILURE_CHANNEL),
        "target": col("email_to"),
        "anomaly_count": null_long,
        "critical_count": null_long,
        "subject": wording.format_failure_subject(table),
        "payload": wording.format_failure_notice(
            table, col("run_id"), col("attempts"), col("error_text")
        ),
    }
    return (
        _with_addresses(failures, settings)
        .withColumns(message)
        .where(col("target") != "")
    )


def with_delivery_status(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add to each queued alert its ``status`` and a summary of the delivery receipts for its run and channel.

    Any ``sent`` receipt makes an alert ``delivered``, regardless of later receipts. Otherwise it is ``failed`` if an
    attempt failed or timed out, ``unconfirmed`` if no outcome is known, or ``unsent`` if there are no receipts.
    Receipts are aggregated before the join, so an alert with many retries contributes only one row.
    """
    join_keys = ["dataset", "table_name", "run_id", "channel"]
    is_failed = col("outcome").isin("failed", "timeout")
    grouped_receipts = receipts.distinct().groupBy(*join_keys)
    outcomes = grouped_receipts.agg(
        count("*").alias("attempts"),
        count_if(is_failed).alias("failures"),
        F.min(when(col("outcome") == "sent", col("attempted_at"))).alias(
            "delivered_at"
        ),
        F.max(when(is_failed, struct("attempted_at", "receipt_id", "error_text")))[
            "error_text"
        ].alias("last_error"),
    )
    status = (
        when(col("delivered_at").isNotNull(), "delivered")
        .when(col("failures") > 0, "failed")
        .when(col("attempts") > 0, "unconfirmed")
        .otherwise("unsent")
    )
    joined_df = outbox.join(outcomes, join_keys, "left").fillna(
        0, ["attempts", "failures"]
    )
    return joined_df.select(
        *outbox.columns, status.alias("status"), *outcomes.drop(*join_keys).columns
    )


def message_text() -> Column:
    """Render an outbox message as text, from a chat message's blocks or an email's subject and body."""
    blocks = from_json("payload", "blocks array<struct<text struct<text string>>>")[
        "blocks"
    ]["text"]["text"]
    lines = when(col("channel") == "chat", blocks).otherwise(
        array("subject", "payload")
    )
    return array_join(lines, "\n")


def channel_status(stored_alerts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each run's ``alert_channels``, a map from channel to success. True means written, not yet delivered."""
    status_map = map_from_entries(sort_array(collect_set(struct("channel", lit(True)))))
    return stored_alerts.groupBy(*keys).agg(status_map.alias("alert_channels"))


def _with_addresses(df: DataFrame, settings: DataFrame | None) -> DataFrame:
    if settings is None:
        settings = create_empty_df(df.sparkSession, SETTINGS_SCHEMA)
    return join_lookup(
        df,
        checkpoint_and_measure(settings.select("dataset", "chat_webhook", "email_to")),
        ["dataset"],
        "left",
    )


def _chat_payload() -> Column:
    def build_block(block_type: str, text_type: str, text: Column) -> Column:
        return struct(
            lit(block_type).alias("type"),
            struct(lit(text_type).alias("type"), text.alias("text")).alias("text"),
        )

    title = wording.format_alert_title(chat_marker(), wording.full_name())
    counts = wording.format_alert_counts(
        col("run_id"), col("anomaly_count"), col("critical_count")
    )
    # Block and text type names are defined by the chat webhook API.
    blocks = array(
        build_block("header", "plain_text", title),
        build_block("section", "mrkdwn", counts),
        build_block("section", "mrkdwn", chat_excerpt()),
    )
    return to_json(struct(title.alias("text"), blocks.alias("blocks")))
