"""Streaming top-k topic lists per calendar day and per sliding window."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, timestamp_seconds

from newstide.functions.times import (
    HOUR_SECONDS,
    record_time,
    time_bucket_index,
    to_utc_date,
)
from newstide.jobs.refresh import read_published_lists, refresh_lists
from newstide.operators.counting import add_counts, unit_counts
from newstide.operators.ranking import top_topics
from newstide.operators.records import with_date
from newstide.schema import DAILY_COUNTS_SCHEMA, DEFAULT_TOP_K
from newstide.sinks.results import overwrite_date_partitions
from newstide.sinks.tables import PartitionedTable
from newstide.streaming.job import StreamJob, expand_day_partitions


@dataclass(frozen=True)
class DailyTopLists(StreamJob):
    """Incrementally update the published JSON of each day's top topics."""

    length: int = DEFAULT_TOP_K

    rereads_batch = False

    def apply_batch(self, records: DataFrame, batch_id: str) -> None:
        refresh_lists(records, self.output, batch_id, self.length)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_published_lists(spark, self.output)


@dataclass(frozen=True)
class SlidingTopLists(StreamJob):
    """Maintain the top topics per sliding window, by default 24 hours with a 6-hour slide.

    Counts are stored once per slide, not once per window. A window's list is recomputed from its
    slides whenever a batch updates a day that the window overlaps.
    """

    window_hours: int = 24
    slide_hours: int = 6
    length: int = DEFAULT_TOP_K

    def __post_init__(self) -> None:
        if (
            not 0 < self.slide_hours <= self.window_hours
            or self.window_hours % self.slide_hours
        ):
            raise ValueError("a window must be a whole, positive number of slides")

    def apply_batch(self, records: DataFrame, batch_id: str) -> None:
        table = PartitionedTable(
            records.sparkSession,
            self.path("counts"),
            f"{DAILY_COUNTS_SCHEMA}, slide bigint",
        )
        keys = ("date", "slide")
        slide = time_bucket_index(
            record_time(col("date_text")), self.slide_hours * HOUR_SECONDS
        )
        dated_df = with_date(records).withColumn("slide", slide)
        dates = table.partitions_of(dated_df)
        table.merge(
            batch_id,
            unit_counts(dated_df, keys),
            lambda df: add_counts(df, keys),
            dates,
        )

        window_days = math.ceil(self.window_hours / 24)
        start_days = expand_day_partitions(dates, before=window_days)
        slides_df = table.read(expand_day_partitions(start_days, after=window_days))
        ranked_df = self._rank_windows(slides_df).withColumn(
            "date", to_utc_date(col("window_start"))
        )
        updated_df = ranked_df.where(col("date").cast("string").isin(start_days))
        overwrite_date_partitions(updated_df, self.path("lists"), "parquet")

    def read(self, spark: SparkSession) -> DataFrame:
        schema = "window_start timestamp, rank int, topic string, count bigint"
        return spark.read.schema(schema).parquet(
            self.path("lists"), recursiveFileLookup=True
        )

    def _rank_windows(self, slides_df: DataFrame) -> DataFrame:
        earliest_slide = col("slide") - (self.window_hours // self.slide_hours - 1)
        window_start = timestamp_seconds(
            col("first_slide") * (self.slide_hours * HOUR_SECONDS)
        )
        # Repartition by topic before exploding so the per-window rows are never shuffled.
        exploded_df = (
            slides_df.repartition("topic")
            .withColumn("first_slide", explode(sequence(earliest_slide, "slide")))
            .withColumn("window_start", window_start)
        )
        return top_topics(
            add_counts(exploded_df, ["window_start"]), self.length, ["window_start"]
        )
