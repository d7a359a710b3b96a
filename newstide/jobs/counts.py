"""Jobs that maintain daily topic count tables by full rebuild or incremental merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from newstide.operators.counting import (
    count_mentions_and_records,
    explode_record_topics,
)
from newstide.operators.records import with_date
from newstide.operators.sketches import build_daily_topic_sketches
from newstide.schema import DAILY_COUNTS_SCHEMA
from newstide.sinks.tables import PartitionedTable, overwrite_table
from newstide.storage.paths import join_path


def rebuild_counts(records: DataFrame, output: str) -> DataFrame:
    """Overwrite and return ``<output>/counts``: mention and article counts by date and topic."""
    return overwrite_table(
        count_mentions_and_records(with_date(records)), join_path(output, "counts")
    )


def rebuild_sketches(records: DataFrame, output: str) -> DataFrame:
    """Overwrite and return ``<output>/sketches``: one distinct-topic sketch per day.

    Each sketch is about 16 KB, and any date range can be estimated from the sketches alone.
    """
    return overwrite_table(
        build_daily_topic_sketches(with_date(records)), join_path(output, "sketches")
    )


def merged_counts_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the article counts table, with each row's batch count and latest arrival time."""
    return PartitionedTable(
        spark, output, f"{DAILY_COUNTS_SCHEMA}, batches int, last_arrival timestamp"
    )


def _merge_batch_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("date", "topic").agg(
        F.sum("count").alias("count"),
        F.sum("batches").cast("int").alias("batches"),
        F.max("last_arrival").alias("last_arrival"),
    )


def merge_counts(records: DataFrame, output: str, batch: str) -> None:
    """Merge one batch into the stored counts. Replaying the same ``batch`` name is a no-op."""
    table = merged_counts_table(records.sparkSession, output)
    dated_records = with_date(records)
    if table.has_applied(batch):
        return
    batch_counts = (
        explode_record_topics(dated_records, "date", "arrived_at")
        .groupBy("date", "topic")
        .agg(count("*").alias("count"), F.max("arrived_at").alias("last_arrival"))
        .withColumn("batches", lit(1))
    )
    table.merge(
        batch, batch_counts, _merge_batch_counts, table.partitions_of(dated_records)
    )
