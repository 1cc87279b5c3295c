"""Quality-gated publishing: quarantine deliveries with critical null rates and upsert the rest by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tablewatch.frames import run_concurrently, join_lookup, checkpoint_and_measure
from tablewatch.functions import rules
from tablewatch.functions.clock import utc_day, week_start
from tablewatch.functions.values import column, present, round_statistic
from tablewatch.sources.folders import Folder
from tablewatch.sources.stores import SnapshotTable

_VERDICTS = (
    "load_dt date, row_count bigint, failing_columns array<string>, verdict string"
)


class GatedTable:
    """A published table with one row per ``key``, plus its delivery verdict and quarantine tables.

    A delivery is all rows with the same UTC date in ``load_column``. It is quarantined if any ``required`` column has a
    critical null rate. Valid rows are deduplicated by key, keeping the latest by ``load_column`` and then the greatest
    by ``tie_breakers``. The published table is partitioned by week of first load, so a merge rewrites only the affected
    partitions.
    """

    def __init__(
        self,
        output: Folder,
        schema: StructType,
        key: str,
        load_column: str,
        required: Sequence[str],
        tie_breakers: Sequence[str] = (),
    ):
        def extend_schema(ddl: str) -> StructType:
            return StructType([*schema, *StructType.fromDDL(ddl)])

        self.schema = schema
        self.key = key
        self.load_column = load_column
        self.required = required
        self.precedence = [load_column, *tie_breakers]
        self.verdicts = SnapshotTable(output / "delivery_verdicts", _VERDICTS)
        self.quarantine = SnapshotTable(
            output / "quarantine",
            extend_schema("reason string, failing_columns array<string>"),
        )
        self.published = SnapshotTable(
            output / "published",
            extend_schema("first_loaded_at timestamp"),
            rebalance=False,
        )

    def publish(self, batch_name: str, batch: DataFrame) -> None:
        """Validate and upsert a batch of complete deliveries. If interrupted, retry with the same ``batch_name``."""
        verdicts = checkpoint_and_measure(self._judge(batch))
        dated_df = batch.withColumn("load_dt", utc_day(column(self.load_column)))
        checked_df = join_lookup(
            dated_df, verdicts.select("load_dt", "failing_columns"), ["load_dt"]
        )
        reason = when(size("failing_columns") > 0, "held_delivery").when(
            column(self.key).isNull(), "missing_key"
        )
        rejected_df = checked_df.withColumn("reason", reason).where(reason.isNotNull())
        valid_df = checked_df.where(reason.isNull()).withColumn(
            "first_loaded_at", column(self.load_column)
        )
        writes = [
            lambda: self.verdicts.put(verdicts.rows, batch_name),
            lambda: self.quarantine.put(rejected_df, batch_name),
            lambda: self.published.merge(
                valid_df,
                week_start(utc_day("first_loaded_at")),
                self._winners,
                [self.key],
            ),
        ]
        run_concurrently(batch.sparkSession, writes)

    def _judge(self, batch: DataFrame) -> DataFrame:
        null_rates = {
            name: round_statistic(
                count_if(present(self.schema[name]).isNull()) / count("*")
            )
            for name in self.required
        }
        failing_columns = array_compact(
            array(
                *(
                    when(rules.null_severity(rate) == "critical", name)
                    for name, rate in null_rates.items()
                )
            )
        )
        deliveries = batch.groupBy(utc_day(column(self.load_column)).alias("load_dt"))
        delivery_stats = deliveries.agg(
            count("*").alias("row_count"), failing_columns.alias("failing_columns")
        )
        return delivery_stats.withColumn(
            "verdict", rules.gate_verdict(size("failing_columns"))
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        """Return the latest record per key. The full row is the final tie-breaker, so batch order does not matter."""
        row_struct = struct(*(column(name) for name in self.schema.names)).alias("row")
        sort_key = struct(
            *(present(self.schema[name]) for name in self.precedence), row_struct
        )
        latest_df = df.groupBy(column(self.key)).agg(
            F.max(sort_key).alias("best"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        return latest_df.select("best.row.*", "first_loaded_at")
