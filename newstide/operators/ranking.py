"""Rank topics by count, with three ways of handling ties.

``top_topics``
    Exactly k topics; ties are broken by topic name in code point order.
``get_top_k_with_ties``
    Every topic with rank k or better, so ties at the cutoff make the list longer.
``top_levels``
    The k highest distinct counts, each with its first topic in code point order.

The data can be heavily skewed by date, so none of these shuffles a whole day to a single task.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    desc,
    first,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    spark_partition_id,
    xxhash64,
)

from newstide.operators.counting import Keys
from newstide.operators.lookups import LookupTable
from newstide.schema import DEFAULT_TOP_K
from newstide.storage.workspace import materialize

SortOrder = Sequence[str | Column]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS_PER_GROUP = 256


def get_top_k_per_group(
    df: DataFrame, by: Keys, order_by: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first k rows of each group in the given order, numbered from 1 in ``rank_col``.

    Spark's window group limit keeps k rows per group in each task before the shuffle, but only up
    to a threshold. For a larger k, groups are salted and each salt bucket is limited first.
    """
    if k < 1:
        raise ValueError(f"a list needs a length of at least 1, not {k}")

    def limit_per_group(
        candidates: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).where(col(rank_col) <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, *by, pmod(xxhash64(*df.columns), _SALT_BUCKETS_PER_GROUP)
        ).drop(rank_col)
    return limit_per_group(df, *by)


def top_topics(
    counts: DataFrame, k: int = DEFAULT_TOP_K, by: Keys = ("date",)
) -> DataFrame:
    """Return the top k topics per group, keeping all columns and adding ``rank`` after the keys."""
    non_key_columns = [name for name in counts.columns if name not in by]
    return get_top_k_per_group(counts, by, [desc("count"), "topic"], k).select(
        *by, "rank", *non_key_columns
    )


def top_levels(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each date's k highest distinct counts, each with its first topic by name."""
    distinct_counts = counts.groupBy("date", "count").agg(F.min("topic").alias("topic"))
    return top_topics(distinct_counts.select("date", "topic", "count"), k)


def get_top_k_with_ties(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each date's topics with rank k or better, where tied topics share a rank.

    Each partition first keeps its local top k with ties, which usually leaves very few rows. Any
    number of topics can tie, though, so ranks are computed from the k highest counts alone and then
    joined back. Null dates are ranked as their own group.
    """
    local_window = Window.partitionBy("date", "task").orderBy(desc("count"))
    candidates = (
        counts.withColumn("task", spark_partition_id())
        .withColumn("rank", rank().over(local_window))
        .where(col("rank") <= k)
        .drop("task", "rank")
    )
    ranks = (
        top_topics(candidates, k)
        .groupBy(col("date").alias("ranked_date"), col("count").alias("ranked_count"))
        .agg(F.min("rank").alias("rank"))
    )
    join_condition = col("date").eqNullSafe(col("ranked_date")) & (
        col("count") == col("ranked_count")
    )
    return candidates.join(ranks, join_condition).select(
        "date", "topic", "count", "rank"
    )


def collect_topics_by_date(ranked_topics: DataFrame) -> DataFrame:
    """Collect each date's topics into a ``listed`` array. Intended for lists of bounded length."""
    return ranked_topics.groupBy("date").agg(collect_list("topic").alias("listed"))


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number all rows from 1 in a total order, without moving them to a single partition.

    Rows are range-partitioned, sorted and materialized with IDs that are consecutive within each
    partition. Only each partition's first ID and size are collected, to compute its offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = col("serial") + get(lit(offsets), col("part"))
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def sort_counts_globally(counts: DataFrame) -> DataFrame:
    """Add each row's ``position`` across all dates, ordered by descending count."""
    return add_global_row_number(counts, [desc("count"), "date", "topic"], "position")


def rank_all_topics(counts: DataFrame) -> DataFrame:
    """Compute each topic's ``rank``, dense rank (``level``) and row number (``position``) per date.

    All rows are numbered in one range sort. The window only processes one row per distinct count,
    and a date with n mentions has fewer than sqrt(2n) of those.
    """
    numbered = add_global_row_number(counts, ["date", desc("count"), "topic"], "row")
    count_desc_window = Window.partitionBy("date").orderBy(desc("count"))
    levels = (
        numbered.groupBy("date", "count")
        .agg(F.min("row").alias("level_row"))
        .withColumns(
            {
                "level": F.row_number().over(count_desc_window),
                "rows_before": first("level_row").over(count_desc_window) - 1,
            }
        )
    )
    with_levels = LookupTable.of(levels).join(numbered, ["date", "count"])
    return with_levels.select(
        "date",
        "topic",
        "count",
        (col("level_row") - col("rows_before")).cast("int").alias("rank"),
        "level",
        (col("row") - col("rows_before")).cast("int").alias("position"),
        (col("row") == col("level_row")).alias("leads_level"),
    )


def compare_ranking_rules(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the topics in the top k by mentions (with ties) or in ``top_levels`` by records.

    ``counts`` must be a materialized table with ``mentions`` and ``records``. Each ranking reduces
    to a few values per date, so a single join is enough to flag every topic.
    """
    most_mentioned = get_top_k_per_group(counts, ["date"], [desc("mentions")], k)
    cutoffs = most_mentioned.groupBy("date").agg(
        F.min("mentions").alias("fewest_mentions")
    )
    record_counts = counts.where(col("records") > 0).withColumnRenamed(
        "records", "count"
    )
    level_topics = collect_topics_by_date(top_levels(record_counts, k))
    return (
        LookupTable.of(cutoffs.join(level_topics, "date", "left"))
        .join(counts, "date")
        .select(
            *counts.columns,
            (col("mentions") >= col("fewest_mentions")).alias("in_mention_list"),
            array_contains("listed", col("topic"))
            .eqNullSafe(True)
            .alias("in_level_list"),
        )
        .where(col("in_mention_list") | col("in_level_list"))
    )
