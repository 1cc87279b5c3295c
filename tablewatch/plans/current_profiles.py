"""Tables for looking up the latest and point-in-time profiles."""

from bisect import bisect_right
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit

from tablewatch.frames import unnest
from tablewatch.functions import findings
from tablewatch.functions.clock import utc_day
from tablewatch.functions.rules import NUMERIC_STATISTICS
from tablewatch.functions.values import nan_as_null
from tablewatch.operators import history, profile
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import SnapshotTable
from tablewatch.sources.warehouse import TABLE_KEY

PARTS_PER_TIER = 8


class CurrentProfiles:
    """The latest profile of each table, maintained incrementally with merge-on-read.

    All of a table's columns are stored in one row, so a newer row inserts, updates and deletes columns at once. A row
    with no columns is kept as a tombstone, so a late-arriving older profile cannot restore deleted columns.

    Each merge writes the batch's latest profiles as one partition, and reads select the latest row across partitions.
    Once a tier reaches ``PARTS_PER_TIER`` partitions, they are compacted into one partition in the next tier. This
    keeps the partition count low and rewrites each row only once per tier.
    """

    def __init__(
        self,
        output: Folder,
        schema: str = f"profile_id bigint, {profile.PROFILE_SCHEMA}",
    ):
        self.table = SnapshotTable(output / "current_profiles", schema)

    def merge(self, profiles: DataFrame, label: str | None = None) -> None:
        """Upsert ``profiles``, keeping the latest profile per table. Replaying a batch is idempotent."""
        partitions, tier, to_compact = self.table.parts, 0, []
        while (
            len(
                tier_partitions := [
                    partition
                    for partition in partitions
                    if partition.startswith(f"{tier}-")
                ]
            )
            + 1
            >= PARTS_PER_TIER
        ):
            tier, to_compact = tier + 1, to_compact + tier_partitions
        df = self.table.read(to_compact).unionByName(profiles.to(self.table.schema))
        self.table.put(
            history.latest_profiles(df),
            f"{tier}-{len(tier_partitions)}",
            label,
            cleared=to_compact,
        )

    def read(self, tables: DataFrame | None = None) -> DataFrame:
        """Return the latest profile per table, optionally restricted to those listed in ``tables``."""
        df = self.table.read()
        if tables is not None:
            df = df.join(tables.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_semi")
        return history.latest_profiles(df)

    def columns(self) -> DataFrame:
        """Return one row per current column with its ``ordinal`` and statistics, replacing NaN with null."""
        column_stats = unnest(
            self.read(),
            "column_stats",
            *TABLE_KEY,
            *history.PROFILE_ORDER,
            number="ordinal",
        )
        return column_stats.withColumns(
            {name: nan_as_null(name) for name in ("null_rate", *NUMERIC_STATISTICS)}
        )


class NullRatesByDay:
    """Null rates from saved profiles, partitioned by day so that queries read only the days they need.

    Each day with at least one new profile has a partition containing every profile that was current during that day.
    """

    _SCHEMA = (
        "profile_id bigint, dataset string, table_name string, profiled_at timestamp, "
        "column_stats array<struct<null_rate double>>, dt date"
    )

    def __init__(self, output: Folder):
        self.table = SnapshotTable(output / "null_rates_by_day", self._SCHEMA)

    @property
    def is_built(self) -> bool:
        return self.table.label is not None

    def build(self, profiles: DataFrame) -> None:
        """Overwrite the table with the null rates from ``profiles``."""
        profile_dates = lit(
            profiles.agg(collect_set(utc_day("profiled_at"))).first()[0]
        ).cast("array<date>")
        stats = findings.select_stats_fields("null_rate").alias("column_stats")
        null_rates = profiles.select(*TABLE_KEY, *history.PROFILE_ORDER, stats)
        valid_from = utc_day("profiled_at")
        valid_to = utc_day("replaced_at")
        as_of_date = explode(
            F.filter(
                profile_dates,
                lambda day: day.between(valid_from, coalesce(valid_to, day)),
            )
        )
        daily = history.with_replaced_at(null_rates).withColumn("dt", as_of_date)
        self.table.replace(daily, col("dt"), cleared=self.table.parts, label="built")

    def read(self, days: Iterable[date]) -> DataFrame:
        """Return every profile that was current at any point during ``days``. The result may contain duplicates."""
        partitions = self.table.parts
        insertion_points = {bisect_right(partitions, day.isoformat()) for day in days}
        return self.table.read(
            partitions[index - 1] for index in insertion_points if index
        ).drop("dt")
