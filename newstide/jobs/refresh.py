"""Incremental refresh of published top lists to account for late-arriving records.

Full counts are stored in ``<output>/counts`` alongside the JSON in ``<output>/lists``, so an
unranked topic can later enter a list with its complete count without reprocessing old records.
"""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators.counting import add_counts, count_records_by_topic
from newstide.operators.ranking import top_topics
from newstide.operators.records import with_date
from newstide.operators.results import flatten_results, nest_ranked_lists
from newstide.schema import DAILY_COUNTS_SCHEMA, DEFAULT_TOP_K
from newstide.sinks.results import overwrite_date_partitions
from newstide.sinks.tables import PartitionedTable
from newstide.sources.results import read_results
from newstide.storage.paths import join_path
from newstide.storage.workspace import temporary_table


def refresh_lists(
    records: DataFrame, output: str, batch: str, length: int = DEFAULT_TOP_K
) -> list[str]:
    """Merge a batch, rewrite the top lists for the affected dates, and return those dates.

    A replayed batch is republished without being counted twice, so a retry recovers from a failure
    between the merge and publish steps.
    """
    counts_table = PartitionedTable(
        records.sparkSession, join_path(output, "counts"), DAILY_COUNTS_SCHEMA
    )
    with temporary_table(count_records_by_topic(with_date(records))) as batch_counts:
        dates = counts_table.merge(batch, batch_counts, add_counts)
    overwrite_date_partitions(
        nest_ranked_lists(top_topics(counts_table.read(dates), length)),
        join_path(output, "lists"),
    )
    return dates


def read_published_lists(spark: SparkSession, output: str) -> DataFrame:
    """Read the currently published lists as ``date, rank, topic, count`` rows."""
    return flatten_results(read_results(spark, join_path(output, "lists")))
