"""Ingest raw record files into a typed table, so downstream jobs scan only the data they need."""

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat, lit, regexp_extract, when
from pyspark.sql.types import StructType

from newstide.operators.lookups import LookupTable
from newstide.operators.records import validate_lines
from newstide.schema import REJECTED_LINE_SCHEMA, TYPED_RECORD_SCHEMA
from newstide.sinks.tables import PartitionedTable
from newstide.sources.record_files import file_names, read_lines
from newstide.sources.tables import read_table_at
from newstide.storage.paths import ensure_input_not_overwritten, join_path
from newstide.storage.workspace import materialize, scratch_folder

_RECORDS, _QUARANTINE = "records", "quarantine"


def _records_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = (
        StructType([*TYPED_RECORD_SCHEMA])
        .add("file_name", "string")
        .add("load", "string")
    )
    return PartitionedTable(spark, join_path(output, _RECORDS), schema)


def _quarantine_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = (
        StructType([*REJECTED_LINE_SCHEMA]).add("load", "string").add("month", "string")
    )
    return PartitionedTable(
        spark, join_path(output, _QUARANTINE), schema, partition="month"
    )


def _stage_validated_lines(
    validated: DataFrame, scratch_dir: str
) -> tuple[DataFrame, list[str], list[str]]:
    """Materialize the lines and return them with the valid rows' dates and rejected rows' months.

    Both lists are collected as observed metrics during the write to avoid extra scans.
    """
    observation = Observation()
    dates = collect_set("date").cast("array<string>").alias("dates")
    months = collect_set(when(col("reason").isNotNull(), col("month"))).alias("months")
    staged = materialize(validated.observe(observation, dates, months), scratch_dir)
    return staged, observation.get["dates"], observation.get["months"]


def run_ingest(
    spark: SparkSession,
    input_root: str,
    selector: str,
    output: str,
    any_line_end: bool = False,
) -> DataFrame:
    """Load the selected files into a date-partitioned table and return the full table.

    Lines that fail schema validation go to a separate quarantine table. A load replaces existing
    rows from the selected files and preserves all others. Only partitions with new or previously
    loaded rows from those files are rewritten, and each load becomes visible to readers atomically.
    """
    for table_name in (_RECORDS, _QUARANTINE):
        ensure_input_not_overwritten(spark, input_root, join_path(output, table_name))
    lines = read_lines(spark, input_root, selector, any_line_end)
    load_id = uuid.uuid4().hex
    filenames = sorted(set(file_names(lines))) or [""]
    # This predicate is pushed down to the scan to skip row groups of files from other periods.
    in_file_range = col("file_name").between(filenames[0], filenames[-1])
    month = concat(lit("m"), regexp_extract("file_name", r"\A[0-9]{6}", 0))
    with scratch_folder(spark) as scratch_dir:
        selected_files = LookupTable.of(
            spark.createDataFrame(pa.table({"file_name": filenames})), scratch_dir
        )
        validated = validate_lines(lines).withColumns(
            {"load": lit(load_id), "month": month}
        )
        validated, dates, months = _stage_validated_lines(validated, scratch_dir)

        def drop_stale_rows(df: DataFrame) -> DataFrame:
            flagged = selected_files.select("*", "true AS selected").join(
                df, "file_name", "left"
            )
            return flagged.where(col("selected").isNull() | (col("load") == load_id))

        for table, rows, incoming_partitions in (
            (
                _quarantine_table(spark, output),
                validated.where(col("reason").isNotNull()),
                months,
            ),
            (
                _records_table(spark, output),
                validated.where(col("reason").isNull()),
                dates,
            ),
        ):
            existing_rows = table.read()
            incoming_rows = rows.select(existing_rows.columns)
            stale_rows = selected_files.join(
                existing_rows.where(in_file_range), "file_name", "left_semi"
            )
            stale_partitions = table.partitions_of(stale_rows)
            merge_fn = drop_stale_rows if stale_partitions else lambda df: df
            table.merge(
                load_id,
                incoming_rows,
                merge_fn,
                [*incoming_partitions, *stale_partitions],
            )
    return read_ingested_records(spark, output)


def read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the 27 typed columns of the valid records. Filtering on ``date`` prunes partitions."""
    return _records_table(spark, output).read().selectExpr(*TYPED_RECORD_SCHEMA.names)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``file_name``, ``line_text`` and ``reason`` of every quarantined line."""
    return (
        _quarantine_table(spark, output).read().selectExpr(*REJECTED_LINE_SCHEMA.names)
    )


def read_stored_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a path containing either ``run_ingest`` output or plain Parquet data."""
    if _records_table(spark, path).exists():
        return read_ingested_records(spark, path)
    return read_table_at(spark, path, "news_records")
