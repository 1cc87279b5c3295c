"""Jobs that write, maintain and query the audit log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, length, lit

from tablewatch.frames import join_lookup, checkpoint_and_measure
from tablewatch.functions.clock import utc_month
from tablewatch.operators import audit, lineage, trends
from tablewatch.operators.audit import RECORD_KEY
from tablewatch.operators.explain import explain
from tablewatch.plans import housekeeping, outputs, saved_runs
from tablewatch.queries import shop
from tablewatch.sources.folders import work_folder
from tablewatch.sources.replay import ordered_batches
from tablewatch.sources.warehouse import TABLE_KEY

AUDITED_DAYS = (shop.QUARTER[0], date(2025, 3, 5))
SMALL_APPENDS = 12


def audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight-field audit record for each saved run with anomalies."""
    return audit.audit_records(
        explain(saved_runs.run_reports(shop.read(spark, data_dir, "saved_profiles")))
    )


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the saved runs twice to a copy of the audit log and return it, flagging new records as ``appended``."""
    existing_records = _read_audit_log(spark, data_dir)
    profiles = shop.read(spark, data_dir, "saved_profiles")
    log = outputs.audit_log(work_folder(spark, "audit"))
    log.append(existing_records)
    saved_runs.audit_profiles(profiles, log)
    saved_runs.audit_profiles(profiles, log)
    existing_keys = checkpoint_and_measure(
        audit.deduplicate_records(existing_records).withColumn("known", lit(True))
    )
    flagged_df = join_lookup(log.read(), existing_keys, RECORD_KEY, "left").withColumn(
        "appended", isnull("known")
    )
    return flagged_df.select(
        *RECORD_KEY, "anomaly_count", "critical_count", "anomaly_details", "appended"
    )


def audit_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the audit log into a findings table and return records that are malformed or have mismatched counts."""
    _, invalid_df = housekeeping.validate_audit_log(
        _read_audit_log(spark, data_dir), work_folder(spark, "audit")
    )
    return invalid_df.select(
        *RECORD_KEY, "copies", "problem", "found_anomalies", "found_critical"
    )


def audit_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the audit log as small appends, compact it, and compare before and after by dataset and month."""
    log = housekeeping.CompactedAuditLog(work_folder(spark, "audit"))
    for batch in ordered_batches(
        _read_audit_log(spark, data_dir), col("created_at"), SMALL_APPENDS
    ):
        log.appended.append(batch)
    log.compact()

    group_keys = ["dataset", utc_month("created_at").alias("month_start")]
    stats_before = (
        log.appended.read().groupBy(*group_keys).agg(count("*").alias("rows_before"))
    )
    stats_after = (
        log.read()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("rows_after"),
            count_distinct("table_name").alias("table_count"),
            F.sum("anomaly_count").alias("anomaly_total"),
            F.sum("critical_count").alias("critical_total"),
            F.sum(length("anomaly_details") + length("llm_explanation")).alias(
                "text_length"
            ),
        )
    )
    return stats_before.join(stats_after, ["dataset", "month_start"], "left")


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest audit records for ``checkout_sessions``, the most active table."""
    return audit.report_history(
        _read_audit_log(spark, data_dir), "ecommerce", "checkout_sessions"
    )


def report_history_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest audit records per table, with the change in anomaly count since the previous record."""
    count_columns = ("anomaly_count", "critical_count", "anomaly_change")
    histories = audit.report_histories(_read_audit_log(spark, data_dir))
    return histories.select(
        *TABLE_KEY, "recency", "run_id", "created_at", *count_columns, "llm_explanation"
    )


def gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each dataset's daily gate verdict from the audit log, with the length of each failure streak."""
    return trends.gate_history(_read_audit_log(spark, data_dir), AUDITED_DAYS)


def anomaly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by severity at the table, dataset and warehouse levels."""
    return trends.scorecard(_read_audit_log(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group findings that recur on consecutive days into incidents."""
    return trends.incidents(_read_audit_log(spark, data_dir))


def upstream_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each critical audit record to its upstream root-cause table for that day."""
    return lineage.root_causes(
        _read_audit_log(spark, data_dir), shop.read(spark, data_dir, "table_lineage")
    )


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.read(spark, data_dir, "dq_audit_log")
