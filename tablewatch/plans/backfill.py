"""Backfill the daily check over a historical date range in a single query plan."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat

from tablewatch.frames import unnest
from tablewatch.functions.clock import day_of, within_days
from tablewatch.limits import Limits
from tablewatch.operators import detect, profile, volume
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import SnapshotTable
from tablewatch.sources.warehouse import TABLE_KEY, Table


def daily_anomalies(
    table: Table,
    start_date: date,
    end_date: date,
    date_column: str = volume.DATE_COLUMN,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return one row per anomaly in each day's data, numbered per day. An empty day can only report a volume drop."""
    if start_date > end_date:
        raise ValueError(
            f"the backfill ends on {end_date}, before it starts on {start_date}"
        )
    df = table.rows.where(within_days(table.rows, date_column, start_date, end_date))
    profiles = profile.nest_profiles(
        profile.rule_inputs([table.with_rows(df)], {"dt": day_of(df, date_column)}),
        ["dt"],
    )
    column_findings = profiles.select(
        *TABLE_KEY,
        "dt",
        concat(*detect.column_findings(limits, fresh=True)).alias("findings"),
    )

    daily = volume.history_counts(
        [table], start_date, end_date, limits.lookback_days, date_column
    )
    volumes = volume.volume_by_day(daily, limits.lookback_days).where(
        col("dt").between(start_date, end_date)
    )
    anomalies = concat(coalesce("findings", array()), detect.volume_findings(limits))
    return unnest(
        volumes.join(column_findings, [*TABLE_KEY, "dt"], "left"),
        anomalies,
        *TABLE_KEY,
        "dt",
        "volume.row_count",
    )


def backfill(
    table: Table,
    start_date: date,
    end_date: date,
    output: Folder,
    date_column: str = volume.DATE_COLUMN,
    limits: Limits = Limits(),
) -> DataFrame:
    """Overwrite the table's anomalies for this date range only, and return all of its stored anomalies."""
    anomalies = daily_anomalies(table, start_date, end_date, date_column, limits)
    anomaly_table = SnapshotTable(
        output / "daily_anomalies" / table.folder_name, anomalies.schema
    )
    anomaly_table.replace_days(
        anomalies,
        col("dt"),
        [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ],
    )
    return anomaly_table.read()
