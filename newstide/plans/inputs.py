"""Input loaders shared by the queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newstide.operators.counting import count_records_by_topic, count_total_records
from newstide.operators.records import with_date
from newstide.sources.replay import export_lines, restore_files
from newstide.sources.tables import read_table
from newstide.storage.paths import join_path
from newstide.storage.workspace import scratch_folder


def news_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load all delivered records."""
    return read_table(spark, table_dir, "news_records")


def dated_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the records that have a valid timestamp and add a ``date`` column."""
    return with_date(news_records(spark, table_dir))


def daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the number of articles per date and topic."""
    return count_records_by_topic(dated_records(spark, table_dir))


def load_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the number of articles per date."""
    return count_total_records(dated_records(spark, table_dir))


@contextmanager
def archived_files(
    spark: SparkSession, table_dir: str, named: bool = False
) -> Iterator[str]:
    """Write the archived lines as record files to a temporary directory and yield its path.

    The original file names are preserved if ``named`` is set.
    """
    write_files = restore_files if named else export_lines
    with scratch_folder(spark) as scratch_dir:
        output_dir = join_path(scratch_dir, "files")
        write_files(read_table(spark, table_dir, "record_lines"), output_dir)
        yield output_dir
