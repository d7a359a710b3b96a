"""Upsert job that keeps the latest version of each record as duplicates and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from newstide.operators.versions import current_versions, has_record_id, with_shard
from newstide.schema import DELIVERED_RECORD_SCHEMA
from newstide.sinks.tables import PartitionedTable, append_batch
from newstide.storage.paths import join_path


def latest_records_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of each record's latest version, with all fields and a delivery count."""
    schema = (
        StructType([*DELIVERED_RECORD_SCHEMA])
        .add("deliveries", "long")
        .add("shard", "string")
    )
    return PartitionedTable(
        spark, join_path(output, "records"), schema, partition="shard"
    )


def _merge_record_versions(versions: DataFrame) -> DataFrame:
    return current_versions(versions, summed=("deliveries",))


def upsert_records(records: DataFrame, output: str, batch: str) -> None:
    """Upsert one batch by ``record_id``, writing rows without an ID to ``<output>/quarantine``.

    Batches may arrive out of order, and replaying the same ``batch`` name is a no-op.
    """
    table = latest_records_table(records.sparkSession, output)
    if table.has_applied(batch):
        return
    append_batch(
        records.where(~has_record_id()), join_path(output, "quarantine"), batch
    )
    valid_records = records.where(has_record_id()).select(
        *DELIVERED_RECORD_SCHEMA.names
    )
    versions = with_shard(valid_records.withColumn("deliveries", lit(1).cast("bigint")))
    table.merge(batch, versions, _merge_record_versions)
