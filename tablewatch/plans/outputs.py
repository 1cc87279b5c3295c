"""Output tables shared by several jobs, and their paths within the output folder."""

from tablewatch.operators import alerts, audit, profile, requests
from tablewatch.operators.detect import RUN_KEY
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import AppendLog, SnapshotTable


def audit_log(output: Folder) -> AppendLog:
    """Return the audit log: one record per run with anomalies, partitioned by dataset."""
    return AppendLog(
        output / "dq_audit_log", audit.AUDIT_SCHEMA, RUN_KEY, folder_per="dataset"
    )


def project_audit_log(output: Folder) -> AppendLog:
    """Return the project audit log: one record per served request with anomalies, partitioned by project."""
    schema = f"project_id string, {audit.AUDIT_SCHEMA}"
    return AppendLog(
        output / "project_audit_log", schema, RUN_KEY, folder_per="project_id"
    )


def delivery_audit_log(output: Folder) -> SnapshotTable:
    """Return the delivery audit log: one record per streamed delivery with anomalies.

    Late-arriving rows can change a record, so records are overwritten rather than appended.
    """
    return SnapshotTable(output / "delivery_audit_log", audit.AUDIT_SCHEMA)


def alert_outbox(output: Folder) -> AppendLog:
    """Return the outbox read by alert senders: one message per run and channel, with a section per job or run date."""
    return AppendLog(
        output / "alert_outbox", alerts.OUTBOX_SCHEMA, [*RUN_KEY, "channel"]
    )


def profile_store(output: Folder) -> AppendLog:
    """Return the store of full nested profiles, with one row per ``profile_id``."""
    return AppendLog(
        output / "profiles",
        f"profile_id bigint, {profile.PROFILE_SCHEMA}",
        ["profile_id"],
    )


def rejected_requests(output: Folder) -> AppendLog:
    """Return the log of rejected requests, with the raw body and rejection reason of each."""
    return AppendLog(
        output / "rejected_requests", requests.REJECTED_SCHEMA, ["request_id"]
    )
