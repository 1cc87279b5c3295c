"""Exact daily numeric profiles, updated incrementally with each batch, including late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tablewatch.functions.clock import day_of
from tablewatch.functions.values import column
from tablewatch.operators import distribution
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import DayArchive, SnapshotTable

_KEY = ["dt", "column_name"]
_FREQUENCIES = "dt date, column_name string, value double, frequency bigint, last_loaded_at timestamp"
_PROFILES = (
    "dt date, column_name string, row_count bigint, null_count bigint, cardinality bigint, mean double, std double, "
    "min_val double, max_val double, last_loaded_at timestamp"
)


class DailyProfiles:
    """Daily profiles computed from the stored value frequencies of each batch.

    Frequencies are stored because exact distinct counts are not additive. A merge uses them to recompute the affected
    days without rescanning the source table. Batches are keyed by name, so a replay overwrites the batch instead of
    double-counting it.
    """

    def __init__(
        self,
        output: Folder,
        column_names: Sequence[str],
        date_column: str,
        load_column: str,
    ):
        self.names = column_names
        self.date_column = date_column
        self.load_column = load_column
        self.frequencies = DayArchive(output / "daily_frequencies", _FREQUENCIES, "dt")
        self.profiles = SnapshotTable(output / "daily_profiles", _PROFILES)

    def merge(self, batch_name: str, batch: DataFrame) -> None:
        """Upsert the profiles for the days present in the batch."""
        id_columns = [
            day_of(batch, self.date_column).alias("dt"),
            column(self.load_column).alias("loaded_at"),
        ]
        unpivoted = distribution.unpivot_numeric_columns(
            batch.where(column(self.date_column).isNotNull()), self.names, id_columns
        )
        value_counts = unpivoted.groupBy(*_KEY, "value").agg(
            count("*").alias("frequency"), F.max("loaded_at").alias("last_loaded_at")
        )
        affected_days = self.frequencies.add(batch_name, value_counts)
        self.profiles.replace_days(
            _profile(self.frequencies.read(affected_days)), col("dt"), affected_days
        )


def _profile(batch_frequencies: DataFrame) -> DataFrame:
    is_null = col("value").isNull()
    totals = batch_frequencies.groupBy(*_KEY).agg(
        F.sum("frequency").alias("row_count"),
        F.sum(when(is_null, col("frequency")).otherwise(0)).alias("null_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    frequencies = (
        batch_frequencies.where(~is_null)
        .groupBy(*_KEY, "value")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return totals.join(
        distribution.weighted_moments(frequencies, _KEY), _KEY, "left"
    ).fillna({"cardinality": 0})
