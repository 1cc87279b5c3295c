"""Alert suppression: a finding triggers another alert only after a cooldown since its last alert."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
)

from tablewatch.frames import checkpoint, checkpoint_with, join_lookup
from tablewatch.operators import audit, ordered
from tablewatch.sources.warehouse import TABLE_KEY

SUPPRESSION_WINDOW = timedelta(hours=72)

FINDING_KEY = [*TABLE_KEY, "anomaly_type", "column_name", "severity"]


def suppress_repeat_alerts(
    audit_log: DataFrame, cooldown: timedelta = SUPPRESSION_WINDOW
) -> DataFrame:
    """Return the occurrences that trigger an alert, each with its ``suppressed_after`` count.

    Each alert depends on the previous one, which a window function cannot express, so this uses pointer jumping.
    Every occurrence points to the one that would alert next. In each iteration, known alerts mark their targets and
    every pointer doubles its jump distance, so the iteration count is logarithmic in the number of cooldown periods
    the log spans. A finding's occurrences are never collected into a single task.
    """
    if cooldown <= timedelta(0):
        raise ValueError(f"the quiet period must be positive, not {cooldown}")
    findings = audit.with_anomalies(audit_log).select(
        *TABLE_KEY, unix_micros("created_at").alias("at"), inline("anomalies")
    )
    occurrences = checkpoint(findings.select(*FINDING_KEY, "at").distinct())
    index = col("number")
    target_index = col("target")
    state = _with_successors(
        occurrences, cooldown // timedelta(microseconds=1)
    ).withColumns(
        {"suppressed_after": target_index - index - 1, "notified": index == 0}
    )
    is_alert_with_target = col("notified") & target_index.isNotNull()
    while True:
        checkpointed, metrics = checkpoint_with(
            state, unfinished=count_if(is_alert_with_target)
        )
        if not metrics["unfinished"]:
            alerts = checkpointed.rows.where("notified")
            return alerts.select(
                *FINDING_KEY,
                timestamp_micros("at").alias("notified_at"),
                "suppressed_after",
            )
        marked_targets = checkpointed.where(is_alert_with_target).select(
            *FINDING_KEY, target_index.alias("number"), lit(True).alias("marked")
        )
        next_targets = checkpointed.select(
            *FINDING_KEY, index.alias("target"), target_index.alias("further")
        )
        joined = join_lookup(
            checkpointed.rows, marked_targets, [*FINDING_KEY, "number"], "left"
        )
        joined = join_lookup(joined, next_targets, [*FINDING_KEY, "target"], "left")
        updates = {"notified": coalesce("marked", "notified"), "target": col("further")}
        state = joined.withColumns(updates).drop("marked", "further")


def _with_successors(occurrences: DataFrame, cooldown_micros: int) -> DataFrame:
    """Add each occurrence's zero-based index (``number``) and the index of its successor (``target``).

    The successor is the first occurrence at least ``cooldown_micros`` later. Both indexes count the occurrences
    before a timestamp, so a single running sum over both timestamps computes them.
    """
    events = occurrences.selectExpr(
        "*", f"stack(2, at, 1L, at + {cooldown_micros}, 0L) AS (moment, seen)"
    )
    sum_columns = {"before": col("seen")}
    running_counts = ordered.with_running_aggregate(
        events, FINDING_KEY, ["moment", "seen"], F.sum, sum_columns, inclusive=False
    )
    return (
        running_counts.fillna({"before": 0})
        .groupBy(*FINDING_KEY, "at")
        .agg(F.min("before").alias("number"), F.max("before").alias("target"))
    )
