"""Streaming file sources that monitor directories for new record files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from newstide.schema import DELIVERED_RECORD_SCHEMA
from newstide.sources.record_files import declared_fields, file_options, with_arrival

# By default, Spark skips files modified more than a week before the newest file it has seen.
# A late file keeps its old modification time when it is moved in, and must still be read.
_UNLIMITED_FILE_AGE = "36500d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_files(
    spark: SparkSession,
    root: str,
    files_per_batch: int | None = None,
    selector: str = "*",
    any_line_end: bool = False,
) -> DataFrame:
    """Stream records with ``arrived_at`` from the raw files that land under ``root``."""
    reader = _create_stream_reader(spark, files_per_batch).options(
        **file_options(selector, any_line_end)
    )
    return with_arrival(declared_fields(reader.text(root)))


def watch_records(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records with ``arrived_at`` from the Parquet files that land in ``root``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(DELIVERED_RECORD_SCHEMA)
        .parquet(root)
    )
