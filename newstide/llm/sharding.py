"""Uniform two-pass shuffle of a table into shards, using only built-in Spark functions.

The first pass uses a seeded hash to distribute records into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of the table (Rao, 1961; Sandelius, 1962), which is split into shards of equal row
counts.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    array_union,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from newstide.functions.fields import let
from newstide.llm.columns import digest
from newstide.operators.lookups import HotKeys, LookupTable, hashable_columns
from newstide.storage.workspace import materialize, scratch_folder

BUCKET_BYTES = 2 << 20

# Per-record memory overhead in a task, in bytes, excluding the record's content.
_RECORD_OVERHEAD = 256
_TASK_BYTES = 64 << 20
_COPIES_PER_BATCH = 4096


def fisher_yates_permutation(size: Column, seed: Column) -> Column:
    """Return the final position of each of ``size`` items after a Fisher-Yates shuffle.

    Step i swaps positions i and hash(seed, i) mod (i + 1). SQL arrays are immutable, so the swaps
    are traced instead of applied. An item stays at its position until a later step k selects that
    position, and then moves to k. Sorting the writes by position and step gives each item's next
    move, and pointer doubling resolves the chains of moves to final positions.
    """
    steps = sequence(lit(0).cast("long"), size - 1)

    def get_swap_target(step: Column) -> Column:
        return pmod(xxhash64(seed, step), step + 1)

    def build_moves(writes: Column) -> Column:
        def decode_move(write: Column, index: Column) -> Column:
            position = floor(write / size)
            next_step = get(writes, index + 1) - position * size
            return struct(
                (write % size).alias("step"),
                position.alias("place"),
                when(next_step < size, next_step).alias("leaves"),
            )

        return sort_array(transform(writes, decode_move))

    def resolve_positions(moves: Column) -> Column:
        displaced = F.filter(moves, lambda move: move["place"] == move["step"])
        inserted = F.filter(
            moves, lambda move: move["place"] == get_swap_target(move["step"])
        )
        return aggregate(
            sequence(lit(0), ceil(log2(size))),
            transform(displaced, lambda move: coalesce(move["leaves"], move["place"])),
            lambda pointers, _: transform(pointers, lambda pointer: pointers[pointer]),
            lambda ends: transform(
                inserted, lambda m: coalesce(ends[m["leaves"]], m["place"])
            ),
        )

    step_writes = transform(steps, lambda step: step * size + step)
    target_writes = transform(steps, lambda step: get_swap_target(step) * size + step)
    return let(
        let(sort_array(array_union(step_writes, target_writes)), build_moves),
        resolve_positions,
    )


def _explode_copies(records: DataFrame) -> DataFrame:
    """Explode to one row per ``copy``, repartitioning in batches first to avoid skew."""
    last_copy = col("copies") - 1
    batch_starts = sequence(lit(0), last_copy, lit(_COPIES_PER_BATCH))
    copy_ids = sequence("first", least(col("first") + _COPIES_PER_BATCH - 1, last_copy))
    batches = records.withColumn("first", explode(batch_starts)).repartition(
        "key", "first"
    )
    return batches.withColumn("copy", explode(copy_ids)).drop("first", "copies")


def _compute_bucket_offsets(buckets: DataFrame, num_buckets: int) -> DataFrame:
    """Return ``bucket, start``: the row count of all earlier buckets, by a two-level prefix sum."""
    span = floor(col("bucket") / math.isqrt(num_buckets))
    sizes = buckets.groupBy("bucket").count().withColumn("span", span)

    def exclusive_sum(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    spans = sizes.groupBy("span").agg(F.sum("count").alias("count"))
    spans = spans.select("span", exclusive_sum(Window.orderBy("span")).alias("base"))
    offsets = sizes.withColumn(
        "inside", exclusive_sum(Window.partitionBy("span").orderBy("bucket"))
    )
    return offsets.join(spans, "span").selectExpr("bucket", "base + inside AS start")


def _add_content_key(df: DataFrame) -> DataFrame:
    """Wrap each row in a ``record`` struct, with a content hash ``key`` and a size in ``bytes``."""
    values = hashable_columns(df)
    sizes = [coalesce(octet_length(value.cast("string")), lit(0)) for value in values]
    return df.select(
        digest(*values, *[value.isNull() for value in values]).alias("key"),
        sum(sizes, lit(_RECORD_OVERHEAD).cast("long")).alias("bytes"),
        struct("*").alias("record"),
    )


def _shuffle_buckets(
    bucketed: DataFrame, num_buckets: int, num_tasks: int, seed: int
) -> DataFrame:
    """Shuffle the records within each bucket and return ``record, position``.

    Each input row holds either an ``entry`` or the ``start`` offset of its ``bucket``. Adjacent
    buckets go to the same task, so each task writes to only a few shards.
    """
    buckets = (
        bucketed.withColumn(
            "task", expr(f"int(bucket * {num_tasks} div {num_buckets})")
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket")
        .agg(F.max("start").alias("start"), collect_list("entry").alias("entries"))
    )

    def compare_hashes(a: Column, b: Column) -> Column:
        return (a["draw"] > b["draw"]).cast("int") - (a["draw"] < b["draw"]).cast("int")

    # collect_list does not guarantee an order, so sort first to make the result deterministic.
    entries = array_sort("entries", compare_hashes).alias("entry")
    positions = fisher_yates_permutation(
        F.size("entries"), xxhash64(lit(seed), "bucket")
    )
    shuffled = buckets.select(
        "start", inline(arrays_zip(entries, positions.alias("place")))
    )
    return shuffled.selectExpr("entry.record", "start + place AS position")


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard row counts differ by at most one. The order depends only on the row contents and the
    arguments, so it is stable across task retries and input partitionings. Nulls are treated as
    ordinary values, and duplicate rows are placed independently. Existing ``shard`` and ``slot``
    columns are replaced. Full records are shuffled once; the preceding counts use only digests.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    spark = df.sparkSession
    records = _add_content_key(df.drop("shard", "slot"))
    first_copy = lit(0).cast("long").alias("copy")
    row_hash = xxhash64(lit(seed), "key", "copy")
    with scratch_folder(spark) as scratch_dir:
        aggs = count("*").alias("copies"), F.sum("bytes").alias("bytes")
        key_stats = materialize(records.groupBy("key").agg(*aggs), scratch_dir)
        total_rows, total_bytes = (
            key_stats.agg(F.sum("copies"), F.sum("bytes")).fillna(1).first()
        )
        num_buckets = math.ceil(total_bytes / bucket_bytes)
        bucket = pmod(row_hash, lit(num_buckets)).alias("bucket")
        duplicate_keys = LookupTable.of(key_stats.where("copies > 1").drop("bytes"))
        copies = _explode_copies(duplicate_keys.table)
        keys = key_stats.where("copies = 1").select("key", first_copy).union(copies)
        offsets = materialize(_compute_bucket_offsets(keys.select(bucket), num_buckets))

    hot_keys = HotKeys(copies, "key")
    unique_df = duplicate_keys.join(records, "key", "left_anti", hot_keys).select(
        "*", first_copy
    )
    duplicate_df = _explode_copies(
        duplicate_keys.join(records, "key", hot=hot_keys).dropDuplicates(["key"])
    )
    entry = struct(row_hash.alias("draw"), "record").alias("entry")
    # Send each bucket's offset through the same shuffle as an extra row to avoid a join.
    bucketed = unique_df.unionByName(duplicate_df).select(bucket, entry)
    bucketed = bucketed.unionByName(offsets, allowMissingColumns=True)
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), total_bytes // _TASK_BYTES
    )
    shard_expr = f"position * {num_shards} div {total_rows}"
    return _shuffle_buckets(
        bucketed, num_buckets, min(num_buckets, num_tasks), seed
    ).selectExpr(
        "record.*",
        f"int({shard_expr}) AS shard",
        f"position - ({shard_expr} * {total_rows} + {num_shards - 1}) div {num_shards} AS slot",
    )


def write_shards(df: DataFrame, path: str, num_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle the rows into Parquet partitions ``<path>/shard=<n>`` and return the written data.

    Each file holds a sorted range of consecutive slots. Fails if the path already exists.
    """
    shuffled = shuffle_into_shards(df, num_shards, seed)
    sorted_df = shuffled.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return (
        df.sparkSession.read.schema(shuffled.schema).parquet(path).to(shuffled.schema)
    )
