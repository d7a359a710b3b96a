"""Streaming article counts per day and topic, with variants for corrections and late data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from newstide.functions.times import late_arrival_cutoff
from newstide.operators.counting import (
    add_counts,
    count_records_by_topic,
    timed_unit_counts,
    unit_counts,
)
from newstide.operators.records import with_date
from newstide.operators.versions import (
    VERSION_ORDER,
    current_versions,
    has_record_id,
    with_shard,
)
from newstide.schema import DAILY_COUNTS_SCHEMA, DELIVERED_RECORD_SCHEMA
from newstide.sinks.tables import PartitionedTable, append_batch, read_log_table
from newstide.storage.workspace import temporary_table
from newstide.streaming.job import StreamJob


def _merge_timed_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("date", "topic").agg(
        F.sum("count").alias("count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


@dataclass(frozen=True)
class DailyCounts(StreamJob):
    """Maintain article counts per day and topic, with the first and last article timestamps."""

    def apply_batch(self, records: DataFrame, batch: str) -> None:
        table = self._counts(records.sparkSession)
        dated_records = with_date(records)
        table.merge(
            batch,
            timed_unit_counts(dated_records),
            _merge_timed_counts,
            table.partitions_of(dated_records),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._counts(spark).read()

    def _counts(self, spark: SparkSession) -> PartitionedTable:
        schema = f"{DAILY_COUNTS_SCHEMA}, first_time timestamp, last_time timestamp"
        return PartitionedTable(spark, self.path("counts"), schema)


def _merge_counts_and_drop_zeros(counts: DataFrame) -> DataFrame:
    return add_counts(counts).where(col("count") != 0)


@dataclass(frozen=True)
class CorrectedCounts(StreamJob):
    """Maintain daily counts that include only the latest version of each record.

    Each batch retracts the counts for the stored versions of its records and adds those for the
    latest versions; for a duplicate, the two cancel out. Counts are committed before versions, so
    a retried batch can still read the versions it has to retract.
    """

    columns = ("record_id", *VERSION_ORDER)

    def apply_batch(self, records: DataFrame, batch: str) -> None:
        versions_table = self._versions(records.sparkSession)
        incoming = with_shard(records.where(has_record_id()))
        shards = versions_table.partitions_of(incoming)
        record_ids = incoming.select("record_id").distinct()
        stored_versions = versions_table.read(shards).join(
            record_ids, "record_id", "left_semi"
        )
        latest_versions = current_versions(stored_versions.unionByName(incoming))
        retractions = unit_counts(with_date(stored_versions)).withColumn(
            "count", -col("count")
        )
        deltas = unit_counts(with_date(latest_versions)).unionByName(retractions)
        with temporary_table(_merge_counts_and_drop_zeros(deltas)) as changes:
            self._counts(records.sparkSession).merge(
                batch, changes, _merge_counts_and_drop_zeros
            )
        versions_table.merge(batch, incoming, current_versions, shards)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._counts(spark).read()

    def _counts(self, spark: SparkSession) -> PartitionedTable:
        return PartitionedTable(spark, self.path("counts"), DAILY_COUNTS_SCHEMA)

    def _versions(self, spark: SparkSession) -> PartitionedTable:
        schema = (
            "record_id string, arrived_at timestamp, date_text string, all_names string, "
            "shard string"
        )
        return PartitionedTable(spark, self.path("versions"), schema, partition="shard")


@dataclass(frozen=True)
class GracePeriodCounts(StreamJob):
    """Maintain daily counts that are final after a grace period; route late records to ``late``.

    Lateness is based on each record's ``arrived_at`` rather than a watermark, so the result does
    not depend on micro-batch boundaries.
    """

    grace_hours: int = 48

    columns = tuple(DELIVERED_RECORD_SCHEMA.names)

    # Only late records need every column, so the job materializes its own pruned copy of a batch.
    rereads_batch = False

    def apply_batch(self, records: DataFrame, batch: str) -> None:
        def write_late_records(df: DataFrame) -> None:
            late_df = df.where(col("late").isNotNull()).select("late.*")
            append_batch(late_df, self.path("late"), batch)

        table = self.on_time_counts(records.sparkSession)
        with temporary_table(self._by_lateness(records)) as classified_records:
            on_time_dates = table.partitions_of(
                classified_records, during=write_late_records
            )
            table.merge(
                batch, unit_counts(classified_records), add_counts, on_time_dates
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the ``on_time`` and ``late`` article counts per date and topic."""
        on_time = (
            self.on_time_counts(spark).read().withColumnRenamed("count", "on_time")
        )
        late = count_records_by_topic(
            with_date(self.late_records(spark))
        ).withColumnRenamed("count", "late")
        return (
            on_time.unionByName(late, allowMissingColumns=True)
            .fillna(0)
            .groupBy("date", "topic")
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
        )

    def on_time_counts(self, spark: SparkSession) -> PartitionedTable:
        """Return the table of on-time counts, which late records never change."""
        return PartitionedTable(spark, self.path("counts"), DAILY_COUNTS_SCHEMA)

    def late_records(self, spark: SparkSession) -> DataFrame:
        """Return the late records with all their columns."""
        return read_log_table(spark, self.path("late"), DELIVERED_RECORD_SCHEMA)

    def _by_lateness(self, records: DataFrame) -> DataFrame:
        """Select ``date`` and ``all_names`` for on-time records, and a full ``late`` struct otherwise."""
        is_late = col("arrived_at") >= late_arrival_cutoff(
            col("date"), self.grace_hours
        )
        return with_date(records).select(
            when(~is_late, col("date")).alias("date"),
            when(~is_late, col("all_names")).alias("all_names"),
            when(is_late, struct(*records.columns)).alias("late"),
        )
