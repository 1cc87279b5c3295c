"""Audit log maintenance: quarantine invalid records and compact small files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, date_format, left, lit, url_encode

from tablewatch.frames import checkpoint, union_all, unnest
from tablewatch.functions.clock import utc_month
from tablewatch.operators import audit
from tablewatch.plans import outputs
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import SnapshotTable, save_all


def validate_audit_log(
    audit_log: DataFrame, output: Folder
) -> tuple[DataFrame, DataFrame]:
    """Write and return two tables: the valid records' findings, one per row, and the invalid records in full."""
    records = checkpoint(audit.validate(audit_log))
    findings = unnest(
        records.where(col("problem").isNull()), "anomalies", *audit.RECORD_KEY
    )
    invalid_records = records.where(col("problem").isNotNull()).drop("anomalies")
    return save_all(output, findings=findings, faulty_records=invalid_records)


class CompactedAuditLog:
    """The audit log under ``output``: compacted files partitioned by dataset and month, plus newer appended files.

    The list of compacted source files is committed atomically with the compacted rows. Source files are never
    modified, so an interruption at any point causes no data loss.
    """

    def __init__(self, output: Folder):
        self.appended = outputs.audit_log(output)
        self.compacted = SnapshotTable(
            output / "compacted_audit_log", audit.AUDIT_SCHEMA
        )

    def compact(self) -> None:
        """Merge newly appended files into their monthly partitions and deduplicate. No-op if there are no new files."""
        files = self.appended.read().inputFiles()
        if (new_records := self._unmerged(files)) is not None:
            month = date_format(utc_month("created_at"), "yyyy-MM")
            partition_key = concat_ws("-", left(url_encode("dataset"), lit(64)), month)
            self.compacted.merge(
                new_records,
                partition_key,
                lambda df: df.distinct(),
                label="\n".join(map(_short_name, files)),
            )

    def read(self) -> DataFrame:
        """Return all records without opening source files that have already been compacted."""
        new_records = self._unmerged(self.appended.read().inputFiles())
        return (
            self.compacted.read()
            if new_records is None
            else self.compacted.read().unionByName(new_records)
        )

    def _unmerged(self, files: list[str]) -> DataFrame | None:
        merged_files = set((self.compacted.label or "").splitlines())
        paths = [
            unquote(file) for file in files if _short_name(file) not in merged_files
        ]
        return (
            self.appended.folder.spark.read.schema(self.appended.schema).parquet(*paths)
            if paths
            else None
        )


def audit_history(output: Folder, dataset: str) -> DataFrame:
    """Return a dataset's audit records from all jobs under ``output``: runs, requests and streaming deliveries."""
    logs = [
        CompactedAuditLog(output),
        outputs.project_audit_log(output),
        outputs.delivery_audit_log(output),
    ]
    return union_all(log.read().select(*audit.AUDIT_FIELDS) for log in logs).where(
        col("dataset") == dataset
    )


def _short_name(file: str) -> str:
    return "/".join(file.split("/")[-2:])
