"""Readers for a news archive's Parquet tables, stored as ``<table_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newstide.schema import DELIVERED_RECORD_SCHEMA
from newstide.storage.paths import join_path

TABLE_SCHEMAS = {
    "news_records": DELIVERED_RECORD_SCHEMA,
    "record_lines": "line_id bigint, file_name string, line_text string",
    "archive_feeds": "feed_id bigint, written_at timestamp, body string",
    "archive_lines": "run_id bigint, written_at timestamp, line_text string",
    "topic_aliases": "topic string, same_as string",
    "stop_topics": "topic string, reason string",
}


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from any path, using the declared column types of the given table.

    Declared columns that are missing from the data are not added, so a job that needs one fails
    before writing anything instead of reading nulls.
    """
    schema = TABLE_SCHEMAS[table_name]
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    file_schema = spark.read.parquet(path).schema
    fields = [
        declared_schema[field.name] if field.name in declared_schema.names else field
        for field in file_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def get_table_path(table_dir: str, table_name: str) -> str:
    """Return the path of an archive table."""
    return join_path(table_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, table_dir: str, table_name: str) -> DataFrame:
    """Read an archive table by name."""
    return read_table_at(spark, get_table_path(table_dir, table_name), table_name)
