"""Build audit records from reports, read them back and validate them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    lead,
    row_number,
    struct,
    to_json,
    transform,
    when,
)

from tablewatch.frames import with_computed_column
from tablewatch.functions import findings, strict_json
from tablewatch.operators import ordered
from tablewatch.sources.warehouse import TABLE_KEY

HISTORY_ROWS = 10

AUDIT_SCHEMA = (
    "run_id string, dataset string, table_name string, anomaly_count bigint, critical_count bigint, "
    "anomaly_details string, llm_explanation string, created_at timestamp"
)
AUDIT_FIELDS = [field.split()[0] for field in AUDIT_SCHEMA.split(",")]
# Rows that share this key are duplicates written by retries.
RECORD_KEY = [*TABLE_KEY, "run_id", "created_at"]
RECORD_ORDER = ["created_at", "run_id"]

# Maps each JSON key of an anomaly_details entry to its anomaly field.
_DETAIL_FIELD_MAP = {
    "type": "anomaly_type",
    "col": "column_name",
    "desc": "description",
    "severity": "severity",
}


def audit_records(reports: DataFrame, *keep_cols: str) -> DataFrame:
    """Build one audit record per explained report with anomalies. Clean runs produce no record."""
    entries = transform(
        "anomalies",
        lambda anomaly: struct(
            *(
                anomaly[field].alias(json_key)
                for json_key, field in _DETAIL_FIELD_MAP.items()
            )
        ),
    )
    fields = {
        "anomaly_details": to_json(entries, {"ignoreNullFields": "false"}),
        "llm_explanation": col("explanation"),
        "created_at": col("profiled_at"),
    }
    return (
        reports.where("has_anomalies")
        .withColumns(fields)
        .select(*keep_cols, *AUDIT_FIELDS)
    )


def deduplicate_records(audit_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate records, selecting only the key and ``columns`` to avoid shuffling unused text."""
    return audit_log.select(*RECORD_KEY, *columns).distinct()


def with_anomalies(records: DataFrame) -> DataFrame:
    """Parse ``anomaly_details`` into ``anomalies``, which is null unless the input is one JSON array of objects."""
    entries = strict_json.parse_objects(
        "anomaly_details",
        ", ".join(f"`{json_key}` string" for json_key in _DETAIL_FIELD_MAP),
    )

    def rename_fields(entry: Column) -> Column:
        return struct(
            *(
                entry[json_key].alias(field)
                for json_key, field in _DETAIL_FIELD_MAP.items()
            )
        )

    return with_computed_column(records, "anomalies", transform(entries, rename_fields))


def stored_reports(audit_log: DataFrame) -> DataFrame:
    """Return the key and ``anomalies`` of each distinct record whose details parse to a non-empty array."""
    parsed_df = with_anomalies(deduplicate_records(audit_log, "anomaly_details"))
    return parsed_df.where(array_size("anomalies") > 0).drop("anomaly_details")


def validate(audit_log: DataFrame) -> DataFrame:
    """Return each distinct record with its ``copies``, recomputed counts and first ``problem`` (null if valid)."""
    records = with_anomalies(
        audit_log.groupBy(*AUDIT_FIELDS).agg(count("*").alias("copies"))
    )
    total = array_size("anomalies").cast("long")
    critical = findings.count_severity("anomalies", "critical")
    problem = (
        when(total.isNull(), "unreadable")
        .when(total == 0, "no_findings")
        .when(total != col("anomaly_count"), "anomaly_count")
        .when(critical != col("critical_count"), "critical_count")
    )
    return records.withColumns(
        {"problem": problem, "found_anomalies": total, "found_critical": critical}
    )


def report_history(
    audit_log: DataFrame, dataset: str, table: str, limit: int = HISTORY_ROWS
) -> DataFrame:
    """Return one table's latest records as stored, including duplicates, ranked by ``recency``."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, but is {limit}")
    records = audit_log.where(
        (col("dataset") == dataset) & (col("table_name") == table)
    )
    latest_df = records.orderBy(*_newest_first()).limit(limit)
    recency = row_number().over(
        Window.partitionBy(*TABLE_KEY).orderBy(*_newest_first())
    )
    return latest_df.select(
        recency.alias("recency"),
        "run_id",
        "anomaly_count",
        "critical_count",
        "llm_explanation",
        "created_at",
    )


def report_histories(audit_log: DataFrame, limit: int = HISTORY_ROWS) -> DataFrame:
    """Return every table's latest distinct records, each with its ``anomaly_change`` from the previous record."""
    records = deduplicate_records(
        audit_log, "anomaly_count", "critical_count", "llm_explanation"
    )
    latest_df = ordered.first_rows(
        records, TABLE_KEY, _newest_first(), limit + 1
    ).withColumnRenamed("place", "recency")
    prev_count = lead("anomaly_count").over(
        Window.partitionBy(*TABLE_KEY).orderBy("recency")
    )
    return latest_df.withColumn(
        "anomaly_change", col("anomaly_count") - prev_count
    ).where(col("recency") <= limit)


def _newest_first() -> list[Column]:
    return [desc(name) for name in RECORD_ORDER]
