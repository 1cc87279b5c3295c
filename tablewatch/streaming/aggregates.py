"""Streaming aggregations maintained incrementally in Spark's state store, so each row is read only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, struct, window
from pyspark.sql.streaming import DataStreamWriter

from tablewatch.frames import checkpoint_and_measure, melt
from tablewatch.functions import rules
from tablewatch.functions.clock import cutoff_time, day_of, utc_month
from tablewatch.functions.values import column, present
from tablewatch.operators import distribution
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import SnapshotTable
from tablewatch.streaming.job import StreamJob


class AggregateJob(StreamJob):
    """A job with one state row per day, segment or window. Rows are pre-aggregated, so few state partitions suffice."""

    state_partitions = 4


class DailyRowCounts(AggregateJob):
    """Counts rows per day, including how many were loaded after that day's cutoff.

    No watermark is used: it would drop late rows, and a single future-dated row would make all others late. The state
    is only one row per day, so it does not need bounding.
    """

    def __init__(self, output: Folder, date_column: str, load_column: str):
        super().__init__(output)
        self.date_column = date_column
        self.load_column = load_column
        schema = "dt date, row_count bigint, late_rows bigint, last_loaded_at timestamp"
        self.counts = SnapshotTable(output / "daily_row_counts", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        df = stream.select(
            day_of(stream, self.date_column).alias("dt"),
            column(self.load_column).alias("loaded_at"),
        )
        counts_df = (
            df.where(col("dt").isNotNull())
            .groupBy("dt")
            .agg(
                count("*").alias("row_count"),
                count_if(col("loaded_at") > cutoff_time("dt")).alias("late_rows"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        return counts_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self.counts.put(batch_df)
        )

    def results(self) -> DataFrame:
        return self.counts.read()


class RunningProfile(AggregateJob):
    """Maintains cumulative statistics of numeric columns per segment and applies the three-sigma rule to them."""

    def __init__(self, output: Folder, segment: str, column_names: Sequence[str]):
        super().__init__(output)
        self.segment, self.names = segment, column_names
        schema = (
            "segment string, column_name string, row_count bigint, null_rate double, mean double, std double, "
            "min_val double, max_val double, zscore_alert boolean"
        )
        self.profile = SnapshotTable(output / "running_profile", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        unpivoted_df = distribution.unpivot_numeric_columns(
            stream, self.names, [column(self.segment).cast("string").alias("segment")]
        )
        stats_df = unpivoted_df.groupBy("segment", "column_name").agg(
            count("*").alias("row_count"), *distribution.moment_aggregates()
        )
        profile_df = stats_df.withColumns(
            {
                "null_rate": (col("row_count") - col("value_count")) / col("row_count"),
                "zscore_alert": rules.deviates(struct(*rules.ZSCORE_STATISTICS)),
            }
        )
        return profile_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self.profile.put(batch_df)
        )

    def results(self) -> DataFrame:
        return self.profile.read().withColumnRenamed("segment", self.segment)


class NullRateWindows(AggregateJob):
    """Applies the null-rate rule over sliding windows of load time.

    Incomplete windows are written too, so a broken feed is flagged immediately, and a finding clears if later rows
    lower the null rate enough. No watermark is used: a single future-dated row would cause all others to be dropped,
    and the state is only one row per window.
    """

    _KEY = ("window_start", "window_end", "column_name")

    def __init__(
        self,
        output: Folder,
        load_column: str,
        column_names: Sequence[str],
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(output)
        self.load_column = load_column
        self.names = column_names
        self.length = length
        self.slide = slide
        schema = (
            "window_start timestamp, window_end timestamp, column_name string, row_count bigint, null_count bigint, "
            "null_rate double, severity string"
        )
        self.windows = SnapshotTable(output / "null_rate_windows", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        null_counts = array(
            *(count_if(present(stream.schema[name]).isNull()) for name in self.names)
        )
        windows = stream.groupBy(window(self.load_column, self.length, self.slide))
        counts_df = windows.agg(
            count("*").alias("row_count"), null_counts.alias("missing")
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self.store)

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the windows updated by a micro-batch."""
        bounds = [
            col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        null_counts = {
            name: col("missing")[index] for index, name in enumerate(self.names)
        }
        unpivoted = checkpoint_and_measure(
            melt(updates_df, null_counts, [*bounds, "row_count"]).withColumnRenamed(
                "value", "null_count"
            )
        )
        if unpivoted.count:
            self.windows.merge(unpivoted.rows, utc_month("window_start"), self._fullest)

    def results(self) -> DataFrame:
        return self.windows.read().where(col("severity").isNotNull())

    def _fullest(self, counts_df: DataFrame) -> DataFrame:
        """Compute null rate and severity from each window's latest counts. Counts only grow, so the max is the latest."""
        latest_df = counts_df.groupBy(*self._KEY).agg(
            *(F.max(name).alias(name) for name in ("row_count", "null_count"))
        )
        null_rate = col("null_count") / col("row_count")
        return latest_df.withColumns(
            {"null_rate": null_rate, "severity": rules.null_severity(null_rate)}
        )
