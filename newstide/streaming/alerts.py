"""Alerts for topics whose daily article count reaches a threshold."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, explode, lit

from newstide.operators.counting import add_counts, count_records_by_topic, unit_counts
from newstide.operators.ranking import get_top_k_per_group
from newstide.operators.records import with_date
from newstide.schema import DAILY_COUNTS_SCHEMA
from newstide.sinks.tables import PartitionedTable, append_batch, read_log_table
from newstide.streaming.job import StreamJob

_ALERTS_SCHEMA = "date date, topic string, threshold int, reached_at timestamp"


@dataclass(frozen=True)
class TopicAlerts(StreamJob):
    """Emit one alert per date, topic and threshold, in the batch that reaches the threshold.

    ``reached_at`` is the arrival time of the triggering article, assuming batches are ordered by
    ``arrived_at``. Alerts are written before the counts are committed, so a batch retried after a
    failure reads the same counts and idempotently overwrites its own alerts.
    """

    thresholds: tuple[int, ...] = (5, 50, 500)

    columns = ("date_text", "all_names", "arrived_at")

    def apply_batch(self, records: DataFrame, batch: str) -> None:
        table = PartitionedTable(
            records.sparkSession, self.path("counts"), DAILY_COUNTS_SCHEMA
        )
        if table.has_applied(batch):
            return
        dated_records = with_date(records)
        dates = table.partitions_of(dated_records)
        arrival_counts = count_records_by_topic(dated_records, ["date", "arrived_at"])
        append_batch(
            self._crossings(table.read(dates), arrival_counts),
            self.path("alerts"),
            batch,
        )
        table.merge(batch, unit_counts(dated_records), add_counts, dates)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_log_table(spark, self.path("alerts"), _ALERTS_SCHEMA)

    def _crossings(
        self, previous_counts: DataFrame, arrival_counts: DataFrame
    ) -> DataFrame:
        """Find when each running total, starting from the previous count, reaches a threshold."""
        keys = ["date", "topic"]
        order_by = [asc_nulls_first("arrived_at")]
        increments = arrival_counts.unionByName(
            previous_counts, allowMissingColumns=True
        )
        # Each row adds at least 1, so only the first max(thresholds) rows can cross a threshold.
        first_increments = get_top_k_per_group(
            increments, keys, order_by, max(self.thresholds)
        )
        running_total = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(*order_by)
        )
        is_crossing = col("threshold").between(
            col("running") - col("count") + 1, col("running")
        )
        return (
            first_increments.withColumn("running", running_total)
            .withColumn("threshold", explode(lit(sorted(set(self.thresholds)))))
            .where(is_crossing & col("arrived_at").isNotNull())
            .select(*keys, "threshold", col("arrived_at").alias("reached_at"))
        )
