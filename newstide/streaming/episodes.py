"""Streaming sessionization of topic coverage into episodes, with no limit on record lateness."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_seconds

from newstide.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    time_bucket_index,
    to_utc_date,
)
from newstide.operators.counting import timed_unit_counts
from newstide.operators.records import with_date
from newstide.sinks.tables import PartitionedTable
from newstide.streaming.job import StreamJob, expand_day_partitions

_EPISODES_SCHEMA = "topic string, first_time timestamp, last_time timestamp, count bigint, end_date date"


def _aggregate_episodes(grouped: GroupedData) -> DataFrame:
    intervals = grouped.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("count").alias("count"),
    )
    end_date = to_utc_date(col("last_time")).alias("end_date")
    return intervals.select("topic", "first_time", "last_time", "count", end_date)


@dataclass(frozen=True)
class TopicEpisodes(StreamJob):
    """Maintain each topic's episodes. An inactivity gap of more than ``gap_hours`` ends an episode.

    Episodes below ``min_count`` are stored too, since a late record can extend one or merge two.
    The table is partitioned by episode end date.
    """

    gap_hours: int = 6
    min_count: int = 3

    def apply_batch(self, records: DataFrame, batch: str) -> None:
        table = self._episodes(records.sparkSession)
        dated_records = with_date(records)
        dates = table.partitions_of(dated_records.withColumnRenamed("date", "end_date"))
        affected_partitions = dates + self._within_reach(table, dates)
        table.merge(
            batch, self._pieces(dated_records), self._join_up, affected_partitions
        )

    def read(self, spark: SparkSession) -> DataFrame:
        episodes = self._episodes(spark).read()
        return episodes.where(col("count") >= self.min_count).drop("end_date")

    @property
    def _gap(self) -> int:
        return self.gap_hours * HOUR_SECONDS

    def _episodes(self, spark: SparkSession) -> PartitionedTable:
        return PartitionedTable(
            spark, self.path("episodes"), _EPISODES_SCHEMA, partition="end_date"
        )

    def _pieces(self, dated_records: DataFrame) -> DataFrame:
        """Pre-aggregate records into one interval per topic and gap-sized time bucket.

        Records in one bucket always belong to the same episode. This limits skew: the downstream
        window sees only a few rows per day, even for a hot topic.
        """
        bucket = time_bucket_index(col("first_time"), self._gap)
        return _aggregate_episodes(
            timed_unit_counts(dated_records).groupBy("topic", bucket)
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge each topic's intervals that overlap or are at most ``gap_hours`` apart."""
        window = Window.partitionBy("topic").orderBy("first_time", "last_time")
        previous_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_seconds = unix_seconds("first_time") - unix_seconds(previous_end)
        sessionized = intervals.withColumn(
            "is_start", idle_seconds > self._gap
        ).withColumn("episode", count_if("is_start").over(window))
        return _aggregate_episodes(sessionized.groupBy("topic", "episode"))

    def _within_reach(self, table: PartitionedTable, dates: list[str]) -> list[str]:
        """Return the partitions that may hold an episode within ``gap_hours`` of any given date."""
        margin_days = math.ceil(self._gap / DAY_SECONDS)
        nearby_dates = expand_day_partitions(dates, margin_days, margin_days)
        candidates = [
            name
            for name in table.partitions()
            if nearby_dates and name >= nearby_dates[0]
        ]
        if not candidates:
            return []
        start_date = to_utc_date(F.min("first_time")).cast("string")
        date_ranges = (
            table.read(candidates)
            .groupBy(col("end_date").cast("string"))
            .agg(start_date)
        )
        return [
            end
            for end, start in date_ranges.collect()
            if any(start <= d <= end for d in nearby_dates)
        ]
