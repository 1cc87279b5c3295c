"""Audit log trends. Records are aggregated by day first, so window partitions hold at most one row per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    get,
    grouping,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from tablewatch.frames import checkpoint, join_null_safe, union_all, unnest
from tablewatch.functions import rules
from tablewatch.functions.clock import Period, explode_days, utc_day, within_days
from tablewatch.limits import SEVERITIES
from tablewatch.operators import audit
from tablewatch.sources.warehouse import TABLE_KEY

INCIDENT_KEY = [*TABLE_KEY, "anomaly_type", "column_name"]


def gate_history(audit_log: DataFrame, period: Period) -> DataFrame:
    """Return each dataset's daily quality gate verdict and failure streak, using each table's latest record per day."""
    latest_critical_count = F.max(struct(*audit.RECORD_ORDER, "critical_count"))[
        "critical_count"
    ].alias("critical")
    period_records = audit_log.where(within_days(audit_log, "created_at", *period))
    table_counts = period_records.groupBy(
        *TABLE_KEY, utc_day("created_at").alias("dt")
    ).agg(latest_critical_count)
    date_spine = (
        audit_log.select("dataset").distinct().withColumn("dt", explode_days(period))
    )
    daily_verdicts = (
        union_all([table_counts, date_spine])
        .groupBy("dataset", "dt")
        .agg(
            F.count("table_name").alias("tables_with_findings"),
            count_if(col("critical") > 0).alias("failing_tables"),
            coalesce(F.sum("critical"), lit(0)).alias("critical_total"),
        )
        .withColumn("verdict", rules.gate_verdict(col("critical_total")))
    )
    dataset_window = Window.partitionBy("dataset").orderBy("dt")
    last_pass_date = F.max(when(col("verdict") == "passed", col("dt"))).over(
        dataset_window
    )
    return daily_verdicts.withColumn(
        "failing_streak",
        datediff("dt", coalesce(last_pass_date, date_sub(lit(period[0]), 1))),
    )


def scorecard(audit_log: DataFrame) -> DataFrame:
    """Count findings by severity per table, per dataset and overall, with days affected and the most frequent type."""
    severity_counts = {
        f"{level}_findings": count_if(col("severity") == level)
        for level in reversed(SEVERITIES)
    }
    counts = {
        "record_count": count_if(col("seq") == 1),
        "finding_count": F.count("*"),
        **severity_counts,
    }
    findings = unnest(
        audit.stored_reports(audit_log),
        "anomalies",
        *TABLE_KEY,
        utc_day("created_at").alias("dt"),
    )
    agg_exprs = [count.alias(name) for name, count in counts.items()]
    daily_counts = checkpoint(
        findings.groupBy(*TABLE_KEY, "dt", "anomaly_type").agg(*agg_exprs)
    )

    def roll_up_by_scope(dimension: str, *measures: str) -> DataFrame:
        grouped = daily_counts.groupingSets(
            [[dimension], ["dataset", dimension], [*TABLE_KEY, dimension]],
            *TABLE_KEY,
            dimension,
        )
        scope = when(grouping("table_name") == 0, "table").when(
            grouping("dataset") == 0, "dataset"
        )
        return grouped.agg(
            scope.otherwise("all").alias("scope"),
            *(F.sum(name).alias(name) for name in measures),
        )

    keys = ["scope", *TABLE_KEY]
    totals = (
        roll_up_by_scope("dt", *counts)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("*").alias("days_affected"),
        )
    )
    top_types = (
        roll_up_by_scope("anomaly_type", "finding_count")
        .where(col("anomaly_type").isNotNull())
        .groupBy(*keys)
        .agg(
            min_by("anomaly_type", struct(-col("finding_count"), "anomaly_type")).alias(
                "top_type"
            )
        )
    )
    return join_null_safe(totals, top_types, keys, "left")


def incidents(audit_log: DataFrame) -> DataFrame:
    """Group consecutive days with the same finding into incidents (gaps and islands), with their highest severity."""
    severity_levels = lit(list(SEVERITIES))
    # Grouping by record deduplicates both the records and the repeated findings within each one.
    findings = (
        unnest(audit.with_anomalies(audit_log), "anomalies", *audit.RECORD_KEY)
        .groupBy(*INCIDENT_KEY, *audit.RECORD_ORDER)
        .agg(F.max(array_position(severity_levels, col("severity"))).alias("rank"))
    )
    daily_findings = findings.groupBy(
        *INCIDENT_KEY, utc_day("created_at").alias("dt")
    ).agg(F.count("*").alias("records"), F.max("rank").alias("rank"))
    incident_window = Window.partitionBy(*INCIDENT_KEY).orderBy("dt")
    is_incident_start = ~lag("dt").over(incident_window).eqNullSafe(date_sub("dt", 1))
    numbered = daily_findings.withColumn("opens", is_incident_start).withColumn(
        "incident_no", count_if("opens").over(incident_window).cast("int")
    )
    return numbered.groupBy(*INCIDENT_KEY, "incident_no").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").cast("int").alias("day_count"),
        F.sum("records").alias("record_count"),
        get(severity_levels, (F.max("rank") - 1).cast("int")).alias("worst_severity"),
    )
