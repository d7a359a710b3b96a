"""Deduplicate redelivered records by keeping the latest version of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, struct, when, xxhash64

# The version that sorts last by these columns is the current one; nulls sort first.
VERSION_ORDER = ("arrived_at", "date_text", "all_names")

_IRREGULAR_ID_SHARDS = 16


def has_record_id() -> Column:
    """Return a null-safe predicate that is true when ``record_id`` is non-empty."""
    return col("record_id").isNotNull() & (col("record_id") != "")


def with_shard(records: DataFrame) -> DataFrame:
    """Add the ``shard`` key under which all versions of a record are stored.

    An ID starts with its creation timestamp, and a delivery contains mostly recent IDs. Sharding
    by that date limits an upsert to a few shards, whereas hashing would touch them all. IDs in
    any other format fall back to hash partitioning.
    """
    record_id = col("record_id")
    is_regular_id = record_id.rlike(r"\A(?:19|20)[0-9]{2}[01][0-9][0-3][0-9]{7}-")
    hash_shard = concat(lit("other-"), pmod(xxhash64(record_id), _IRREGULAR_ID_SHARDS))
    return records.withColumn(
        "shard", when(is_regular_id, record_id.substr(1, 8)).otherwise(hash_shard)
    )


def current_versions(versions: DataFrame, summed: tuple[str, ...] = ()) -> DataFrame:
    """Return the latest row per ``record_id``, with ``summed`` columns totaled across versions.

    The remaining columns act as tiebreakers, so the result does not depend on row order. Unlike a
    window, an aggregate combines the duplicates of a hot key before the shuffle.
    """
    known_columns = ("record_id", *VERSION_ORDER, *summed)
    other_columns = [name for name in versions.columns if name not in known_columns]
    latest_version = F.max(struct(*VERSION_ORDER, *other_columns)).alias("version")
    return (
        versions.groupBy("record_id")
        .agg(latest_version, *[F.sum(name).alias(name) for name in summed])
        .select("record_id", "version.*", *summed)
        .select(*versions.columns)
    )


def get_latest_records(records: DataFrame, keep_missing_ids: bool = False) -> DataFrame:
    """Return the ID, timestamps and names of each record's latest version.

    Rows without an ID cannot be deduplicated and are dropped unless ``keep_missing_ids`` is set.
    """
    versions = records.select("record_id", *VERSION_ORDER)
    latest = current_versions(versions.where(has_record_id()))
    return (
        latest.union(versions.where(~has_record_id())) if keep_missing_ids else latest
    )
